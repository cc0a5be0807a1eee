-- Reference result of the quality_by_batch job, for DuckDB over the same tables.
SELECT batch_id, count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_quality_rule_count,
       count(*) FILTER (WHERE status = 'failed' AND severity = 'warning')::BIGINT AS warning_quality_failure_count,
       count(*) FILTER (WHERE status = 'failed' AND severity = 'error')::BIGINT AS error_quality_failure_count
FROM rule_results GROUP BY batch_id
