-- Training and query bitmap lines that cannot be used, with the reason.
WITH lines AS (
    SELECT 'train' AS source, line_id, file_name, line_no, value FROM train_bitmaps
    UNION ALL
    SELECT 'query', line_id, file_name, line_no, value FROM query_bitmaps
)
SELECT source, line_id, file_name, line_no, length(value)::INTEGER AS length,
       CASE WHEN length(value) = 0 THEN 'empty' WHEN length(value) < 400 THEN 'short' ELSE 'non_digit' END AS reason
FROM lines
WHERE NOT regexp_matches(value, '^[0-9]{400}')
