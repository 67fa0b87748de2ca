-- Saved stage lines parsed by their stage layout, marked committed and valid.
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
)
SELECT line_id, run_id, stage,
       EXISTS (SELECT 1 FROM stage_commits c WHERE c.run_id = k.run_id AND c.stage = k.stage) AS committed,
       field1, number, votes, valid
FROM checked k
