-- 20-nearest-neighbour predictions of held-out embedding rows over sign bits.
WITH valid AS (
    SELECT vec_id, label, embedding
    FROM embeddings
    WHERE embedding IS NOT NULL AND label IS NOT NULL AND len(embedding) = 64
      AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))
),
bits AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: CASE WHEN x > 0 THEN 1 ELSE 0 END) AS v
    FROM valid
),
pairs AS (
    SELECT q.vec_id AS query_id, s.vec_id, s.label,
           list_sum(list_transform(range(1, 65), lambda i: (q.v[i] - s.v[i]) * (q.v[i] - s.v[i]))) AS d2
    FROM bits q JOIN bits s ON q.vec_id % 10 = 0 AND s.vec_id % 10 <> 0
),
neighbours AS (
    SELECT query_id, label, 1.0 / (1.0 + sqrt(d2::DOUBLE)) AS similarity
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY d2, vec_id) <= 20
),
votes AS (
    SELECT query_id, label, count(*) AS votes, avg(similarity) AS avg_similarity
    FROM neighbours GROUP BY query_id, label
)
SELECT query_id, label AS prediction, votes, avg_similarity
FROM votes
QUALIFY row_number() OVER (PARTITION BY query_id
                           ORDER BY votes DESC, round(avg_similarity, 12) DESC, label) = 1
