-- Five-fold cross-validated accuracy of the neighbour vote for K = 1 to 20.
WITH samples AS (
    SELECT line_id,
           url_decode(replace(file_name, '+', '%2B')) AS sample_id,
           left(url_decode(replace(file_name, '+', '%2B')), 1) AS label,
           line_id % 5 AS fold,
           list_transform(string_split(left(value, 400), ''), lambda c: c::INTEGER) AS v
    FROM train_bitmaps
    WHERE regexp_matches(value, '^[0-9]{400}')
),
pairs AS (
    SELECT q.line_id AS query_id, q.label AS true_label, s.sample_id, s.label, s.line_id, list_sum(list_transform(range(1, 401), lambda i: (q.v[i] - s.v[i]) * (q.v[i] - s.v[i]))) AS d2
    FROM samples q JOIN samples s ON q.fold <> s.fold
),
ranked AS (
    SELECT query_id, true_label, label, 1.0 / (1.0 + sqrt(d2::DOUBLE)) AS similarity,
           row_number() OVER (PARTITION BY query_id ORDER BY d2, sample_id, line_id) AS rn
    FROM pairs
),
neighbours AS (
    SELECT r.*, k.k FROM ranked r JOIN (SELECT unnest(range(1, 21)) AS k) k ON r.rn <= k.k
),
votes AS (
    SELECT query_id, true_label, k, label, count(*) AS votes, avg(similarity) AS avg_similarity
    FROM neighbours GROUP BY query_id, true_label, k, label
),
predictions AS (
    SELECT * FROM votes
    QUALIFY row_number() OVER (PARTITION BY query_id, k
                               ORDER BY votes DESC, round(avg_similarity, 12) DESC, label) = 1
),
acc AS (
    SELECT k::INTEGER AS k, count(*) AS samples, sum(CASE WHEN label = true_label THEN 1 ELSE 0 END) AS correct,
           sum(CASE WHEN label = true_label THEN 1 ELSE 0 END) / count(*) AS accuracy
    FROM predictions GROUP BY k
)
SELECT k, samples, correct, accuracy,
       k = (SELECT k FROM acc ORDER BY accuracy DESC, k LIMIT 1) AS best
FROM acc
