-- Non-zero digits per usable training sample, summarised per label.
WITH s AS (
    SELECT left(url_decode(replace(file_name, '+', '%2B')), 1) AS label,
           400 - length(replace(left(value, 400), '0', '')) AS zeros
    FROM train_bitmaps WHERE regexp_matches(value, '^[0-9]{400}')
)
SELECT label, count(*) AS samples, avg(400 - zeros) AS avg_ink,
       min(400 - zeros)::INTEGER AS min_ink, max(400 - zeros)::INTEGER AS max_ink
FROM s GROUP BY label
