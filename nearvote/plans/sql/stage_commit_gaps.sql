-- Seconds between each stage's commit and the previous stage's commit of the same run.
WITH orders AS (
    SELECT * FROM (VALUES ('name_sd', 1), ('name_sd_sorted', 2), ('gfk_res', 3), ('last_res', 4)) v(stage, o)
),
c AS (SELECT run_id, stage, o, committed_at FROM stage_commits JOIN orders USING (stage))
SELECT a.run_id, a.stage, (epoch_us(a.committed_at) - epoch_us(b.committed_at)) / 1e6 AS seconds
FROM c a JOIN c b ON a.run_id = b.run_id AND b.o = a.o - 1
