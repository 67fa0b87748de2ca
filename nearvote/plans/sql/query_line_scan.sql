-- The current delivery of each query name, its vector or reason, deliveries and versions.
WITH named AS (
    SELECT url_decode(replace(file_name, '+', '%2B')) AS query_id, * FROM query_bitmaps
),
cur AS (
    SELECT query_id, line_id, value
    FROM named
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY written_at DESC, arrived_at DESC, line_id DESC) = 1
),
counts AS (
    SELECT query_id, count(*) AS deliveries, count(DISTINCT value) AS versions FROM named GROUP BY query_id
)
SELECT c.query_id, c.line_id,
       CASE WHEN regexp_matches(value, '^[0-9]{400}')
            THEN list_transform(string_split(left(value, 400), ''), lambda ch: ch::INTEGER) END AS features,
       CASE WHEN length(value) = 0 THEN 'empty'
            WHEN length(value) < 400 THEN 'short'
            WHEN NOT regexp_matches(value, '^[0-9]{400}') THEN 'non_digit' END AS reason,
       n.deliveries, n.versions
FROM cur c JOIN counts n USING (query_id)
