-- One bitmap per query image stem: the latest decodable image, thresholded pixel by pixel.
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
)
SELECT stem AS query_id, bitmap, length(bitmap) >= 400 AS usable, image_id FROM q_bits
