-- Reference result of the committed_watermark job, for DuckDB over the same tables.
SELECT source_name, max(committed_watermark) FILTER (WHERE status = 'succeeded') AS committed_watermark,
       count(*) FILTER (WHERE status = 'succeeded')::BIGINT AS succeeded_run_count
FROM batch_runs GROUP BY source_name
