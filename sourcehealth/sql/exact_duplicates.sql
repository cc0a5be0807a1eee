-- Reference result of the exact_duplicates job, for DuckDB over the same tables.
SELECT b.batch_id, 'batch_exact_duplicate_count' AS rule_code, 'warning' AS severity, CASE WHEN coalesce(d.n, 0) = 0 THEN 'passed' ELSE 'failed' END AS status, CAST(coalesce(d.n, 0) AS DECIMAL(38,9)) AS observed_value, CAST(0 AS DECIMAL(38,9)) AS threshold_value, CAST(coalesce(d.n, 0) AS BIGINT) AS affected_row_count
FROM batch_runs b LEFT JOIN (SELECT batch_id, count(*) - count(DISTINCT source_row_hash) AS n FROM raw_observations GROUP BY 1) d
  ON d.batch_id = b.batch_id
