-- Every training line typed: sample id, label, digit vector, truncation and reason.
SELECT line_id,
       url_decode(replace(file_name, '+', '%2B')) AS sample_id,
       left(url_decode(replace(file_name, '+', '%2B')), 1) AS label,
       CASE WHEN regexp_matches(value, '^[0-9]{400}')
            THEN list_transform(string_split(left(value, 400), ''), lambda c: c::INTEGER) END AS features,
       length(value) > 400 AS truncated,
       CASE WHEN length(value) = 0 THEN 'empty'
            WHEN length(value) < 400 THEN 'short'
            WHEN NOT regexp_matches(value, '^[0-9]{400}') THEN 'non_digit' END AS reason
FROM train_bitmaps
