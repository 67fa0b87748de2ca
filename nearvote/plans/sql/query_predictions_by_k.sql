-- Predictions of every query for K = 1, 3, 5, 7, 9, 11, 15 and 20.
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
    SELECT query_id, label, 1.0 / (1.0 + sqrt(d2::DOUBLE)) AS similarity,
           row_number() OVER (PARTITION BY query_id ORDER BY d2, sample_id, line_id) AS rn
    FROM pairs
),
ks AS (SELECT unnest([1, 3, 5, 7, 9, 11, 15, 20]) AS k),
votes AS (
    SELECT query_id, k, label, count(*) AS votes, avg(similarity) AS avg_similarity
    FROM ranked JOIN ks ON rn <= k
    GROUP BY query_id, k, label
)
SELECT query_id, k::INTEGER AS k, label AS prediction, votes, avg_similarity
FROM votes
QUALIFY row_number() OVER (PARTITION BY query_id, k
                           ORDER BY votes DESC, round(avg_similarity, 12) DESC, label) = 1
