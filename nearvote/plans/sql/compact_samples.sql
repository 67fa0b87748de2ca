-- Usable training lines as a typed sample table.
SELECT line_id, url_decode(replace(file_name, '+', '%2B')) AS sample_id,
       left(url_decode(replace(file_name, '+', '%2B')), 1) AS label,
       left(value, 400) AS bitmap,
       length(replace(left(value, 400), '0', ''))::INTEGER AS ones,
       NOT regexp_matches(left(value, 400), '[2-9]') AS binary
FROM train_bitmaps WHERE regexp_matches(value, '^[0-9]{400}')
