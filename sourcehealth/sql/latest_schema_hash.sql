-- Reference result of the latest_schema_hash job, for DuckDB over the same tables.
WITH h AS (SELECT batch_id, max(schema_hash) AS schema_hash FROM schema_snapshots GROUP BY 1)
SELECT CAST(timezone('UTC', b.extraction_started_at) AS DATE) AS metric_date, b.source_name,
       arg_max(h.schema_hash, (b.extraction_started_at, b.batch_id)) FILTER (WHERE h.schema_hash IS NOT NULL) AS latest_schema_hash
FROM batch_runs b LEFT JOIN h ON h.batch_id = b.batch_id GROUP BY 1, 2
