-- Reference result of the daily_source_health job, for DuckDB over the same tables.
WITH q AS (
  SELECT batch_id, count(*) FILTER (WHERE status = 'failed') AS f,
         count(*) FILTER (WHERE status = 'failed' AND severity = 'warning') AS w,
         count(*) FILTER (WHERE status = 'failed' AND severity = 'error') AS e
  FROM rule_results GROUP BY 1),
h AS (SELECT batch_id, max(schema_hash) AS schema_hash FROM schema_snapshots GROUP BY 1)
SELECT CAST(timezone('UTC', b.extraction_started_at) AS DATE) AS metric_date, b.source_name,
       count(*)::BIGINT AS run_count,
       count(*) FILTER (WHERE b.status = 'succeeded')::BIGINT AS succeeded_run_count,
       count(*) FILTER (WHERE b.status = 'failed')::BIGINT AS failed_run_count,
       coalesce(sum(b.extracted_count), 0)::BIGINT AS extracted_record_count,
       coalesce(sum(b.loaded_count), 0)::BIGINT AS loaded_record_count,
       coalesce(sum(b.rejected_count), 0)::BIGINT AS rejected_record_count,
       coalesce(sum(q.f), 0)::BIGINT AS failed_quality_rule_count,
       coalesce(sum(q.w), 0)::BIGINT AS warning_quality_failure_count,
       coalesce(sum(q.e), 0)::BIGINT AS error_quality_failure_count,
       max(b.committed_watermark) AS latest_committed_watermark,
       arg_max(h.schema_hash, (b.extraction_started_at, b.batch_id)) FILTER (WHERE h.schema_hash IS NOT NULL) AS latest_schema_hash
FROM batch_runs b LEFT JOIN q ON q.batch_id = b.batch_id LEFT JOIN h ON h.batch_id = b.batch_id
GROUP BY 1, 2
