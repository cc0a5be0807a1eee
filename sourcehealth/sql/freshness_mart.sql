-- Reference result of the freshness_mart job, for DuckDB over the same tables.
WITH l AS (SELECT *, CAST(CAST(epoch_us(extraction_started_at) - epoch_us(extraction_end_synced_at) AS DECIMAL(38,9)) / 60000000 AS DECIMAL(38,9)) AS lag FROM batch_runs WHERE extraction_end_synced_at IS NOT NULL)
SELECT CAST(timezone('UTC', extraction_started_at) AS DATE) AS metric_date, source_name, max(lag) AS max_lag_minutes,
       arg_max(lag, (extraction_started_at, batch_id)) AS latest_lag_minutes,
       count(*) FILTER (WHERE lag > 1440)::BIGINT AS stale_run_count
FROM l GROUP BY 1, 2
