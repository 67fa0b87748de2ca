-- Query file deliveries that landed more than an hour after they were written.
SELECT line_id, url_decode(replace(file_name, '+', '%2B')) AS query_id, written_at, arrived_at,
       floor((epoch_us(arrived_at) - epoch_us(written_at)) / 1000000)::BIGINT AS delay_seconds
FROM query_bitmaps
WHERE epoch_us(arrived_at) - epoch_us(written_at) > 3600000000
