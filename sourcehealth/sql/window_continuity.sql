-- Reference result of the window_continuity job, for DuckDB over the same tables.
WITH ok AS (SELECT * FROM batch_runs WHERE status = 'succeeded'),
w AS (
  SELECT batch_id, source_name, overlap_start_synced_at,
         max(committed_watermark) OVER (PARTITION BY source_name ORDER BY extraction_started_at, batch_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_watermark
  FROM ok)
SELECT batch_id, source_name, previous_watermark,
       CAST(CAST(epoch_us(overlap_start_synced_at) - epoch_us(previous_watermark) AS DECIMAL(38,9)) / 60000000 AS DECIMAL(38,9)) AS gap_minutes,
       coalesce(epoch_us(overlap_start_synced_at) - epoch_us(previous_watermark) > 0, false) AS has_gap
FROM w
