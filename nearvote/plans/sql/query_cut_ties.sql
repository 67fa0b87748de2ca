-- Queries whose 20th neighbour ties with samples outside the top 20.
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
),
ranked AS (
    SELECT query_id, d2, row_number() OVER (PARTITION BY query_id ORDER BY d2, sample_id, line_id) AS rn
    FROM pairs
),
kth AS (SELECT query_id, d2 FROM ranked WHERE rn = 20)
SELECT k.query_id, 1.0 / (1.0 + sqrt(k.d2::DOUBLE)) AS kth_similarity,
       count(*) FILTER (WHERE r.rn <= 20) AS tied_inside,
       count(*) FILTER (WHERE r.rn > 20) AS tied_outside
FROM kth k JOIN ranked r ON r.query_id = k.query_id AND r.d2 = k.d2
GROUP BY k.query_id, k.d2
HAVING count(*) FILTER (WHERE r.rn > 20) > 0
