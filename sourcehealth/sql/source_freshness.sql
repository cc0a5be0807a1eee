-- Reference result of the source_freshness job, for DuckDB over the same tables.
SELECT batch_id, 'source_freshness_lag_minutes' AS rule_code, 'warning' AS severity, CASE WHEN CAST(CAST(epoch_us(extraction_started_at) - epoch_us(extraction_end_synced_at) AS DECIMAL(38,9)) / 60000000 AS DECIMAL(38,9)) <= 1440 THEN 'passed' ELSE 'failed' END AS status, CAST(CAST(CAST(epoch_us(extraction_started_at) - epoch_us(extraction_end_synced_at) AS DECIMAL(38,9)) / 60000000 AS DECIMAL(38,9)) AS DECIMAL(38,9)) AS observed_value, CAST(1440 AS DECIMAL(38,9)) AS threshold_value, CAST(CASE WHEN CAST(CAST(epoch_us(extraction_started_at) - epoch_us(extraction_end_synced_at) AS DECIMAL(38,9)) / 60000000 AS DECIMAL(38,9)) <= 1440 THEN 0 ELSE 1 END AS BIGINT) AS affected_row_count
FROM batch_runs WHERE extraction_end_synced_at IS NOT NULL
