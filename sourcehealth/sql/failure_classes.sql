-- Reference result of the failure_classes job, for DuckDB over the same tables.
SELECT source_name,
       CASE WHEN error_summary IS NULL THEN 'unknown'
            ELSE regexp_replace(split_part(error_summary, ':', 1), '^\s+|\s+$', '', 'g') END AS error_class,
       count(*)::BIGINT AS failed_run_count, max(extraction_started_at) AS latest_failed_at
FROM batch_runs WHERE status = 'failed' GROUP BY 1, 2
