-- Identical training vectors carried by samples of two or more labels.
WITH s AS (
    SELECT left(value, 400) AS bitmap, url_decode(replace(file_name, '+', '%2B')) AS sample_id,
           left(url_decode(replace(file_name, '+', '%2B')), 1) AS label
    FROM train_bitmaps WHERE regexp_matches(value, '^[0-9]{400}')
)
SELECT bitmap, count(*) AS samples, count(DISTINCT label) AS labels, min(sample_id) AS min_sample_id
FROM s GROUP BY bitmap HAVING count(DISTINCT label) >= 2
