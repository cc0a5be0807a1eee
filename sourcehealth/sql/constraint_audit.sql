-- Reference result of the constraint_audit job, for DuckDB over the same tables.
SELECT 'batch_runs' AS table_name, 'status_values' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(status IN ('running','succeeded','failed'), true))::BIGINT AS violation_count FROM batch_runs
UNION ALL
SELECT 'batch_runs' AS table_name, 'time_order' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(extraction_ended_at >= extraction_started_at, true))::BIGINT AS violation_count FROM batch_runs
UNION ALL
SELECT 'batch_runs' AS table_name, 'nonnegative_counts' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(extracted_count >= 0 AND loaded_count >= 0 AND duplicate_count >= 0 AND rejected_count >= 0, true))::BIGINT AS violation_count FROM batch_runs
UNION ALL
SELECT 'batch_runs' AS table_name, 'reconciliation' AS constraint_name, count(*) FILTER (WHERE NOT coalesce((extracted_count IS NULL AND loaded_count IS NULL AND duplicate_count IS NULL AND rejected_count IS NULL) OR (extracted_count IS NOT NULL AND loaded_count IS NOT NULL AND duplicate_count IS NOT NULL AND rejected_count IS NOT NULL AND extracted_count = loaded_count + duplicate_count + rejected_count), true))::BIGINT AS violation_count FROM batch_runs
UNION ALL
SELECT 'batch_runs' AS table_name, 'watermark_on_success' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(committed_watermark IS NULL OR status = 'succeeded', true))::BIGINT AS violation_count FROM batch_runs
UNION ALL
SELECT 'batch_runs' AS table_name, 'success_complete' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(status <> 'succeeded' OR (extraction_ended_at IS NOT NULL AND committed_watermark IS NOT NULL AND extracted_count IS NOT NULL), true))::BIGINT AS violation_count FROM batch_runs
UNION ALL
SELECT 'batch_runs' AS table_name, 'version_positive' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(hash_contract_version > 0, true))::BIGINT AS violation_count FROM batch_runs
UNION ALL
SELECT 'raw_observations' AS table_name, 'row_number_positive' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(source_row_number > 0, true))::BIGINT AS violation_count FROM raw_observations
UNION ALL
SELECT 'raw_observations' AS table_name, 'hash_format' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(length(source_row_hash) = 64 AND regexp_full_match(source_row_hash, '[0-9a-f]{64}'), true))::BIGINT AS violation_count FROM raw_observations
UNION ALL
SELECT 'rejected_rows' AS table_name, 'row_number_positive' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(source_row_number > 0, true))::BIGINT AS violation_count FROM rejected_rows
UNION ALL
SELECT 'rejected_rows' AS table_name, 'hash_format' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(source_row_hash IS NULL OR (length(source_row_hash) = 64 AND regexp_full_match(source_row_hash, '[0-9a-f]{64}')), true))::BIGINT AS violation_count FROM rejected_rows
UNION ALL
SELECT 'rule_results' AS table_name, 'severity_values' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(severity IN ('info','warning','error'), true))::BIGINT AS violation_count FROM rule_results
UNION ALL
SELECT 'rule_results' AS table_name, 'status_values' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(status IN ('passed','failed'), true))::BIGINT AS violation_count FROM rule_results
UNION ALL
SELECT 'rule_results' AS table_name, 'affected_nonnegative' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(affected_row_count >= 0, true))::BIGINT AS violation_count FROM rule_results
UNION ALL
SELECT 'schema_snapshots' AS table_name, 'hash_format' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(length(schema_hash) = 64 AND regexp_full_match(schema_hash, '[0-9a-f]{64}'), true))::BIGINT AS violation_count FROM schema_snapshots
UNION ALL
SELECT 'schema_snapshots' AS table_name, 'column_count_positive' AS constraint_name, count(*) FILTER (WHERE NOT coalesce(column_count > 0, true))::BIGINT AS violation_count FROM schema_snapshots
