-- The bitmap store after merging images modified from the cutoff on into the store built before it.
WITH everything AS (
    WITH named AS (
        SELECT *, split_part(url_decode(replace(regexp_extract(origin, '[^/]*$'), '+', '%2B')), '.', 1) AS stem
        FROM train_images
        WHERE height > 0
    ),
    won AS (
        SELECT * FROM named
        QUALIFY row_number() OVER (PARTITION BY stem ORDER BY modified_at DESC, image_id DESC) = 1
    ),
    px AS (
        SELECT stem, image_id, height, width, n_channels, hex(data) AS h, range(0, height * width) AS ps FROM won
    )
    SELECT stem AS sample_id, left(stem, 1) AS label,
           array_to_string(list_transform(ps, lambda p:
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
               END), '') AS bitmap,
           image_id, height, width
    FROM px
),
base AS (
    SELECT split_part(url_decode(replace(regexp_extract(origin, '[^/]*$', 0), '+', '%2B')), '.', 1) AS stem, arg_max(image_id, (modified_at, image_id)) AS base_id
    FROM train_images
    WHERE height > 0 AND modified_at < TIMESTAMP '2026-03-06 00:00:00'
    GROUP BY 1
)
SELECT e.sample_id, e.bitmap, e.image_id,
       CASE WHEN b.base_id IS NULL THEN 'inserted' WHEN b.base_id <> e.image_id THEN 'updated' ELSE 'unchanged' END
           AS action
FROM everything e LEFT JOIN base b ON b.stem = e.sample_id
