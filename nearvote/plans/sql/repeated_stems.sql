-- Training image stems with two or more images, and which image binarization keeps.
WITH imgs AS (SELECT *, split_part(url_decode(replace(regexp_extract(origin, '[^/]*$', 0), '+', '%2B')), '.', 1) AS stem FROM train_images)
SELECT stem, count(*) AS images, count(DISTINCT CASE WHEN height > 0 THEN data END) AS distinct_pictures,
       arg_max(CASE WHEN height > 0 THEN image_id END, CASE WHEN height > 0 THEN (modified_at, image_id) END) AS kept_image_id
FROM imgs GROUP BY stem HAVING count(*) >= 2
