-- Every run finished from its latest committed stage to a prediction.
WITH parsed AS (
    SELECT l.*, string_split(value, chr(9)) AS f,
           len(string_split(value, chr(9))) AS n,
           regexp_replace(string_split(value, chr(9))[1], '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS field1,
           regexp_replace(string_split(value, chr(9))[2], '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t2,
           regexp_replace(string_split(value, chr(9))[3], '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t3
    FROM stage_lines l
),
typed AS (
    SELECT *,
           CASE WHEN stage <> 'last_res' AND n >= 2
                 AND regexp_full_match(t2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN t2::DOUBLE END AS number,
           CASE WHEN stage = 'gfk_res' AND n >= 3 AND regexp_full_match(t3, '[+-]?[0-9]+')
                THEN t3::BIGINT END AS votes
    FROM parsed
),
checked AS (
    SELECT *,
           coalesce(CASE WHEN stage IN ('name_sd', 'name_sd_sorted') THEN n = 2 AND number IS NOT NULL
                         WHEN stage = 'gfk_res' THEN n = 3 AND number IS NOT NULL AND votes IS NOT NULL
                         WHEN stage = 'last_res' THEN n = 1 AND field1 <> ''
                         ELSE false END, false) AS valid
    FROM typed
),
orders AS (
    SELECT * FROM (VALUES ('name_sd', 1), ('name_sd_sorted', 2), ('gfk_res', 3), ('last_res', 4)) v(stage, o)
),
latest AS (
    SELECT c.run_id, arg_max(c.stage, o.o) AS last_committed, max(o.o) AS last_order,
           arg_max(c.committed_at, o.o) AS committed_at
    FROM stage_commits c JOIN orders o USING (stage)
    GROUP BY c.run_id
),
ranked AS (
    SELECT k.run_id, left(f[1], 1) AS label, number AS similarity,
           row_number() OVER (PARTITION BY k.run_id ORDER BY number DESC, f[1], line_no) AS o
    FROM checked k JOIN latest l ON l.run_id = k.run_id AND l.last_committed = 'name_sd'
    WHERE k.stage = 'name_sd' AND valid
    UNION ALL
    SELECT k.run_id, field1, number, line_no
    FROM checked k JOIN latest l ON l.run_id = k.run_id AND l.last_committed = 'name_sd_sorted'
    WHERE k.stage = 'name_sd_sorted' AND valid
),
best AS (
    SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY similarity DESC, o) <= 20
),
votes AS (
    SELECT run_id, label, count(*) AS votes, avg(similarity) AS avg_similarity FROM best GROUP BY run_id, label
    UNION ALL
    SELECT k.run_id, field1, votes, number
    FROM checked k JOIN latest l ON l.run_id = k.run_id AND l.last_committed = 'gfk_res'
    WHERE k.stage = 'gfk_res' AND valid
),
decided AS (
    SELECT run_id, label AS prediction FROM votes
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY votes DESC, round(avg_similarity, 12) DESC, label) = 1
    UNION ALL
    SELECT k.run_id, arg_min(field1, line_no)
    FROM checked k JOIN latest l ON l.run_id = k.run_id AND l.last_committed = 'last_res'
    WHERE k.stage = 'last_res' AND valid
    GROUP BY k.run_id
),
runs AS (SELECT run_id FROM stage_lines UNION SELECT run_id FROM stage_commits)
SELECT r.run_id, l.last_committed AS resumed_from, d.prediction
FROM runs r LEFT JOIN latest l USING (run_id) LEFT JOIN decided d USING (run_id)
