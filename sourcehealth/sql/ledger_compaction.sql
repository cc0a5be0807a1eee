WITH opened AS (
    SELECT batch_id, min((recorded_at, event_id)) AS opening
    FROM run_events WHERE event_type = 'started' GROUP BY batch_id
), finishes AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.batch_id ORDER BY e.recorded_at, e.event_id) AS place
    FROM run_events e JOIN opened o ON o.batch_id = e.batch_id AND (e.recorded_at, e.event_id) > o.opening
    WHERE (e.event_type = 'succeeded' AND e.committed_watermark IS NOT NULL
           AND e.extracted_count >= 0 AND e.loaded_count >= 0 AND e.duplicate_count >= 0 AND e.rejected_count >= 0
           AND e.extracted_count = e.loaded_count + e.duplicate_count + e.rejected_count)
       OR (e.event_type = 'failed' AND regexp_matches(e.error_summary, '\S'))
), totals AS (
    SELECT batch_id, count(*) AS events FROM run_events GROUP BY batch_id
)
SELECT CAST(s.recorded_at AT TIME ZONE 'UTC' AS DATE) AS period, s.batch_id, s.source_name,
       coalesce(f.event_type, 'running') AS status, s.recorded_at AS started_at, f.recorded_at AS ended_at,
       s.overlap_start_synced_at, s.extraction_end_synced_at,
       CASE WHEN f.event_type = 'succeeded' THEN f.committed_watermark END AS committed_watermark,
       CASE WHEN f.event_type = 'succeeded' THEN f.extracted_count END AS extracted_count,
       CASE WHEN f.event_type = 'succeeded' THEN f.loaded_count END AS loaded_count,
       CASE WHEN f.event_type = 'succeeded' THEN f.duplicate_count END AS duplicate_count,
       CASE WHEN f.event_type = 'succeeded' THEN f.rejected_count END AS rejected_count,
       CASE WHEN f.event_type = 'failed' THEN f.error_summary END AS error_summary,
       t.events - 1 - CASE WHEN f.batch_id IS NULL THEN 0 ELSE 1 END AS refused_event_count
FROM opened o
JOIN run_events s ON s.batch_id = o.batch_id AND (s.recorded_at, s.event_id) = o.opening
JOIN totals t ON t.batch_id = o.batch_id
LEFT JOIN finishes f ON f.batch_id = o.batch_id AND f.place = 1
