-- Queries identical to a training sample and whether the vote agrees with those samples.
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
neighbours AS (
    SELECT query_id, label, 1.0 / (1.0 + sqrt(d2::DOUBLE)) AS similarity
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY d2, sample_id, line_id) <= 20
),
votes AS (
    SELECT query_id, label, count(*) AS votes, avg(similarity) AS avg_similarity
    FROM neighbours GROUP BY query_id, label
),
ranked_votes AS (
    SELECT *, row_number() OVER (PARTITION BY query_id
                                 ORDER BY votes DESC, round(avg_similarity, 12) DESC, label) AS label_rank
    FROM votes
),
predictions AS (
    SELECT query_id, label AS prediction, votes, avg_similarity FROM ranked_votes WHERE label_rank = 1
),
matched AS (
    SELECT q.query_id, count(*) AS matches, count(DISTINCT s.label) AS match_labels,
           min(s.label) AS lo, max(s.label) AS hi
    FROM queries q JOIN samples s ON s.bitmap = q.bitmap
    GROUP BY q.query_id
)
SELECT m.query_id, m.matches, m.match_labels, p.prediction, (m.lo = p.prediction AND m.hi = p.prediction) AS agrees
FROM matched m JOIN predictions p USING (query_id)
