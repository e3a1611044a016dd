-- Latest record per run and stage, and one total row per run.
WITH l AS (
  SELECT run_id, stage, seconds, row_count,
         row_number() OVER (PARTITION BY run_id, stage ORDER BY recorded_at DESC, timing_id DESC) AS rn
  FROM stage_timings),
s AS (
  SELECT run_id, stage, seconds, row_count,
         CASE WHEN row_count IS NOT NULL THEN row_count / greatest(seconds, 1e-9) END AS rows_per_second
  FROM l WHERE rn = 1)
SELECT * FROM s
UNION ALL
SELECT run_id, NULL, sum(seconds), NULL, NULL FROM s GROUP BY run_id
