-- Image counts and distinct pictures per source, shape and pixel type.
SELECT 'train' AS source, height, width, n_channels, mode, count(*) AS images, count(DISTINCT data) AS distinct_data
FROM train_images GROUP BY ALL
UNION ALL
SELECT 'query', height, width, n_channels, mode, count(*), count(DISTINCT data)
FROM query_images GROUP BY ALL
