-- Accuracy of sign-bit and real-valued classification of held-out embedding rows per label.
WITH valid AS (
    SELECT vec_id, label, embedding
    FROM embeddings
    WHERE embedding IS NOT NULL AND label IS NOT NULL AND len(embedding) = 64
      AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))
),
vecs AS (
    SELECT vec_id, label,
           list_transform(embedding, lambda x: CASE WHEN x > 0 THEN 1 ELSE 0 END) AS b,
           list_transform(embedding, lambda x: x::DOUBLE) AS d
    FROM valid
),
binary_pairs AS (
    SELECT q.vec_id AS query_id, q.label AS true_label, s.vec_id, s.label, list_reduce(list_transform(range(1, 65), lambda i: (q.b[i] - s.b[i]) * (q.b[i] - s.b[i])), lambda x, y: x + y) AS d2
    FROM vecs q JOIN vecs s ON q.vec_id % 10 = 0 AND s.vec_id % 10 <> 0
),
binary_votes AS (
    SELECT query_id, true_label, label, count(*) AS votes, avg(similarity) AS avg_similarity
    FROM (SELECT *, 1.0 / (1.0 + sqrt(d2::DOUBLE)) AS similarity FROM binary_pairs
          QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY d2, vec_id) <= 20)
    GROUP BY query_id, true_label, label
),
binary_pred AS (
    SELECT query_id, true_label, label AS prediction FROM binary_votes
    QUALIFY row_number() OVER (PARTITION BY query_id
                               ORDER BY votes DESC, round(avg_similarity, 12) DESC, label) = 1
),
dense_pairs AS (
    SELECT q.vec_id AS query_id, q.label AS true_label, s.vec_id, s.label, list_reduce(list_transform(range(1, 65), lambda i: (q.d[i] - s.d[i]) * (q.d[i] - s.d[i])), lambda x, y: x + y) AS d2
    FROM vecs q JOIN vecs s ON q.vec_id % 10 = 0 AND s.vec_id % 10 <> 0
),
dense_votes AS (
    SELECT query_id, true_label, label, count(*) AS votes, avg(similarity) AS avg_similarity
    FROM (SELECT *, 1.0 / (1.0 + sqrt(d2::DOUBLE)) AS similarity FROM dense_pairs
          QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY d2, vec_id) <= 20)
    GROUP BY query_id, true_label, label
),
dense_pred AS (
    SELECT query_id, true_label, label AS prediction FROM dense_votes
    QUALIFY row_number() OVER (PARTITION BY query_id
                               ORDER BY votes DESC, round(avg_similarity, 12) DESC, label) = 1
),
both_methods AS (
    SELECT 'binary' AS method, * FROM binary_pred UNION ALL SELECT 'dense', * FROM dense_pred
)
SELECT method, coalesce(true_label::VARCHAR, 'all') AS true_label, count(*) AS queries,
       sum(CASE WHEN prediction = true_label THEN 1 ELSE 0 END) AS correct,
       sum(CASE WHEN prediction = true_label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM both_methods GROUP BY GROUPING SETS ((method, true_label), (method))
