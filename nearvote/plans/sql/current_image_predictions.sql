-- Predictions of the current image of every query stem, with the image used.
WITH q_named AS (
    SELECT *, split_part(url_decode(replace(regexp_extract(origin, '[^/]*$', 0), '+', '%2B')), '.', 1) AS stem FROM query_images WHERE height > 0
),
q_won AS (
    SELECT * FROM q_named
    QUALIFY row_number() OVER (PARTITION BY stem ORDER BY modified_at DESC, image_id DESC) = 1
),
q_bits AS (
    SELECT stem, image_id, height, width,
           array_to_string(list_transform(range(0, height * width), lambda p:
           CASE WHEN n_channels = 1 THEN
                    CASE WHEN ('0x' || substr(h, 2 * p + 1, 2))::INTEGER > 36 THEN '1' ELSE '0' END
                ELSE
                    CASE WHEN (CASE WHEN n_channels = 4 THEN ('0x' || substr(h, 2 * (p * 4 + 3) + 1, 2))::BIGINT ELSE 255 END)
                              * 16777216
                              + ('0x' || substr(h, 2 * (p * n_channels + 2) + 1, 2))::BIGINT * 65536
                              + ('0x' || substr(h, 2 * (p * n_channels + 1) + 1, 2))::BIGINT * 256
                              + ('0x' || substr(h, 2 * (p * n_channels) + 1, 2))::BIGINT
                              - CASE WHEN n_channels = 4 AND ('0x' || substr(h, 2 * (p * 4 + 3) + 1, 2))::BIGINT < 128
                                     THEN 0 ELSE 4294967296 END
                              > -9868951
                         THEN '1' ELSE '0' END
           END), '') AS bitmap
    FROM (SELECT *, hex(data) AS h FROM q_won)
),
queries AS (
    SELECT stem AS query_id, list_transform(string_split(left(bitmap, 400), ''), lambda c: c::INTEGER) AS v FROM q_bits WHERE length(bitmap) >= 400
),
samples AS (
    SELECT line_id,
           url_decode(replace(file_name, '+', '%2B')) AS sample_id,
           left(url_decode(replace(file_name, '+', '%2B')), 1) AS label,
           list_transform(string_split(left(value, 400), ''), lambda c: c::INTEGER) AS v
    FROM train_bitmaps
    WHERE regexp_matches(value, '^[0-9]{400}')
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
predictions AS (
    SELECT query_id, label AS prediction, votes, avg_similarity
    FROM votes
QUALIFY row_number() OVER (PARTITION BY query_id
                           ORDER BY votes DESC, round(avg_similarity, 12) DESC, label) = 1
)
SELECT p.query_id, p.prediction, p.votes, p.avg_similarity, b.image_id
FROM predictions p JOIN q_bits b ON b.stem = p.query_id
