-- Reference result of the key_integrity_audit job, for DuckDB over the same tables.
SELECT 'batch_runs' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_key_groups,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicate_groups, CAST(0 AS BIGINT) AS orphan_rows
FROM (SELECT batch_id, count(*) AS n FROM batch_runs GROUP BY batch_id) g
UNION ALL
SELECT 'raw_observations' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_key_groups,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicate_groups, CAST((SELECT count(*) FROM raw_observations t WHERE t.batch_id NOT IN (SELECT batch_id FROM batch_runs)) AS BIGINT) AS orphan_rows
FROM (SELECT batch_id, source_row_number, count(*) AS n FROM raw_observations GROUP BY batch_id, source_row_number) g
UNION ALL
SELECT 'rejected_rows' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_key_groups,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicate_groups, CAST((SELECT count(*) FROM rejected_rows t WHERE t.batch_id NOT IN (SELECT batch_id FROM batch_runs)) AS BIGINT) AS orphan_rows
FROM (SELECT batch_id, source_row_number, count(*) AS n FROM rejected_rows GROUP BY batch_id, source_row_number) g
UNION ALL
SELECT 'rule_results' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_key_groups,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicate_groups, CAST((SELECT count(*) FROM rule_results t WHERE t.batch_id NOT IN (SELECT batch_id FROM batch_runs)) AS BIGINT) AS orphan_rows
FROM (SELECT batch_id, rule_code, count(*) AS n FROM rule_results GROUP BY batch_id, rule_code) g
UNION ALL
SELECT 'schema_snapshots' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_key_groups,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicate_groups, CAST((SELECT count(*) FROM schema_snapshots t WHERE t.batch_id NOT IN (SELECT batch_id FROM batch_runs)) AS BIGINT) AS orphan_rows
FROM (SELECT batch_id, source_schema, source_table, count(*) AS n FROM schema_snapshots GROUP BY batch_id, source_schema, source_table) g
