-- Reference result of the count_reconciliation job, for DuckDB over the same tables.
SELECT batch_id, 'batch_row_count_reconciliation' AS rule_code, 'error' AS severity, CASE WHEN (extracted_count - (loaded_count + duplicate_count + rejected_count)) = 0 THEN 'passed' ELSE 'failed' END AS status, CAST((extracted_count - (loaded_count + duplicate_count + rejected_count)) AS DECIMAL(38,9)) AS observed_value, CAST(0 AS DECIMAL(38,9)) AS threshold_value, CAST(abs(extracted_count - (loaded_count + duplicate_count + rejected_count)) AS BIGINT) AS affected_row_count
FROM batch_runs
WHERE extracted_count IS NOT NULL AND loaded_count IS NOT NULL AND duplicate_count IS NOT NULL AND rejected_count IS NOT NULL
