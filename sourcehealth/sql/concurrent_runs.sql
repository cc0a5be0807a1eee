WITH opened AS (
    SELECT batch_id, min((recorded_at, event_id)) AS opening FROM run_events WHERE event_type = 'started' GROUP BY batch_id
), closed AS (
    SELECT e.batch_id, min(e.recorded_at) AS stopped_at
    FROM run_events e JOIN opened o ON o.batch_id = e.batch_id AND (e.recorded_at, e.event_id) > o.opening
    WHERE (e.event_type = 'succeeded' AND e.committed_watermark IS NOT NULL
           AND least(e.extracted_count, e.loaded_count, e.duplicate_count, e.rejected_count) >= 0
           AND e.extracted_count = e.loaded_count + e.duplicate_count + e.rejected_count)
       OR (e.event_type = 'failed' AND regexp_matches(e.error_summary, '\S'))
    GROUP BY e.batch_id
), runs AS (
    SELECT s.batch_id, s.source_name, s.recorded_at AS start, coalesce(c.stopped_at, s.recorded_at + INTERVAL 2 HOUR) AS stop
    FROM opened o JOIN run_events s ON s.batch_id = o.batch_id AND (s.recorded_at, s.event_id) = o.opening
    LEFT JOIN closed c ON c.batch_id = o.batch_id
    WHERE stop > start
), instants AS (
    SELECT source_name, start AS instant FROM runs UNION SELECT source_name, stop FROM runs
), counted AS (
    SELECT i.source_name, i.instant, lead(i.instant) OVER w AS next, (SELECT count(*) FROM runs r WHERE r.source_name = i.source_name AND r.start <= i.instant AND r.stop > i.instant) AS active
    FROM instants i WINDOW w AS (PARTITION BY i.source_name ORDER BY i.instant)
), numbered AS (
    SELECT *, sum(CASE WHEN active < 2 THEN 1 ELSE 0 END) OVER (PARTITION BY source_name ORDER BY instant) AS stretch FROM counted
), stretches AS (
    SELECT source_name, min(instant) AS overlap_start, max(next) AS overlap_end, max(active) AS peak_run_count
    FROM numbered WHERE active > 1 GROUP BY source_name, stretch
)
SELECT source_name, overlap_start, overlap_end,
       (SELECT count(*) FROM runs r WHERE r.source_name = s.source_name AND r.start < s.overlap_end AND r.stop > s.overlap_start) AS run_count, peak_run_count
FROM stretches s
