-- Mean and best query-to-sample similarity per (true label, sample label).
WITH samples AS (
    SELECT line_id,
           url_decode(replace(file_name, '+', '%2B')) AS sample_id,
           left(url_decode(replace(file_name, '+', '%2B')), 1) AS label,
           left(value, 400) AS bitmap,
           list_transform(string_split(left(value, 400), ''), lambda c: c::INTEGER) AS v
    FROM train_bitmaps
    WHERE regexp_matches(value, '^[0-9]{400}')
),
versions AS (
    SELECT url_decode(replace(file_name, '+', '%2B')) AS query_id, value,
           row_number() OVER (PARTITION BY url_decode(replace(file_name, '+', '%2B'))
                              ORDER BY written_at DESC, arrived_at DESC, line_id DESC) AS rn
    FROM query_bitmaps
),
queries AS (
    SELECT query_id, left(value, 400) AS bitmap,
           list_transform(string_split(left(value, 400), ''), lambda c: c::INTEGER) AS v
    FROM versions
    WHERE rn = 1 AND regexp_matches(value, '^[0-9]{400}')
),
pairs AS (
    SELECT q.query_id, s.sample_id, s.label, s.line_id,
           list_sum(list_transform(range(1, 401), lambda i: (q.v[i] - s.v[i]) * (q.v[i] - s.v[i]))) AS d2
    FROM queries q CROSS JOIN samples s
)
SELECT left(query_id, 1) AS true_label, label AS sample_label, count(*) AS pairs,
       avg(1.0 / (1.0 + sqrt(d2::DOUBLE))) AS avg_similarity, max(1.0 / (1.0 + sqrt(d2::DOUBLE))) AS max_similarity
FROM pairs WHERE regexp_full_match(left(query_id, 1), '[0-9]')
GROUP BY ALL
