-- Reference result of the window_violations job, for DuckDB over the same tables.
WITH v AS (
  SELECT r.batch_id, count(*) FILTER (WHERE r.synced_at < b.overlap_start_synced_at OR r.synced_at > b.extraction_end_synced_at) AS n
  FROM raw_observations r JOIN batch_runs b ON b.batch_id = r.batch_id GROUP BY 1)
SELECT b.batch_id, 'batch_synced_at_window_violation_count' AS rule_code, 'error' AS severity, CASE WHEN coalesce(v.n, 0) = 0 THEN 'passed' ELSE 'failed' END AS status, CAST(coalesce(v.n, 0) AS DECIMAL(38,9)) AS observed_value, CAST(0 AS DECIMAL(38,9)) AS threshold_value, CAST(coalesce(v.n, 0) AS BIGINT) AS affected_row_count
FROM batch_runs b LEFT JOIN v ON v.batch_id = b.batch_id
