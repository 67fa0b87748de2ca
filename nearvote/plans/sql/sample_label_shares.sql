-- Usable training samples per label from bitmap files and from binarized training images.
WITH t_named AS (
    SELECT *, split_part(url_decode(replace(regexp_extract(origin, '[^/]*$', 0), '+', '%2B')), '.', 1) AS stem FROM train_images WHERE height > 0
),
t_won AS (
    SELECT * FROM t_named
    QUALIFY row_number() OVER (PARTITION BY stem ORDER BY modified_at DESC, image_id DESC) = 1
),
s AS (
    SELECT 'bitmaps' AS source, left(url_decode(replace(file_name, '+', '%2B')), 1) AS label
    FROM train_bitmaps WHERE regexp_matches(value, '^[0-9]{400}')
    UNION ALL
    SELECT 'images', left(stem, 1) FROM t_won WHERE height * width >= 400
)
SELECT source, label, count(*) AS samples, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM s GROUP BY source, label
