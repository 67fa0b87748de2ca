-- Every training and query image checked: decodability, size, stem, label and stem repeats.
WITH imgs AS (
    SELECT image_id, 'train' AS source, height, width, split_part(url_decode(replace(regexp_extract(origin, '[^/]*$', 0), '+', '%2B')), '.', 1) AS stem FROM train_images
    UNION ALL
    SELECT image_id, 'query', height, width, split_part(url_decode(replace(regexp_extract(origin, '[^/]*$', 0), '+', '%2B')), '.', 1) FROM query_images
)
SELECT image_id, source, stem, left(stem, 1) AS label, regexp_full_match(left(stem, 1), '[0-9]') AS label_is_digit,
       CASE WHEN height <= 0 THEN 'undecodable' WHEN height * width < 400 THEN 'undersized'
            WHEN height * width > 400 THEN 'oversized' ELSE 'ok' END AS status,
       count(*) OVER (PARTITION BY source, stem) AS stem_rows
FROM imgs
