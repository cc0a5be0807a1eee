-- Reference result of the quality_gate job, for DuckDB over the same tables.
SELECT batch_id, coalesce(bool_or(status = 'failed' AND severity = 'error'), false) AS blocked,
       count(*) FILTER (WHERE status = 'failed' AND severity = 'warning')::BIGINT AS quality_warning_count
FROM rule_results GROUP BY batch_id
