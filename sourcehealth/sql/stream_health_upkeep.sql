WITH opened AS (
    SELECT batch_id, min((recorded_at, event_id)) AS opening FROM run_events WHERE event_type = 'started' GROUP BY batch_id
), closed AS (
    SELECT e.batch_id, arg_min(e, (e.recorded_at, e.event_id)) AS finish
    FROM run_events e JOIN opened o ON o.batch_id = e.batch_id AND (e.recorded_at, e.event_id) > o.opening
    WHERE (e.event_type = 'succeeded' AND e.committed_watermark IS NOT NULL
           AND e.extracted_count >= 0 AND e.loaded_count >= 0 AND e.duplicate_count >= 0 AND e.rejected_count >= 0
           AND e.extracted_count = e.loaded_count + e.duplicate_count + e.rejected_count)
       OR (e.event_type = 'failed' AND regexp_matches(e.error_summary, '\S'))
    GROUP BY e.batch_id
), runs AS (
    SELECT s.batch_id, s.source_name, s.recorded_at AS started_at, c.finish
    FROM opened o JOIN run_events s ON s.batch_id = o.batch_id AND (s.recorded_at, s.event_id) = o.opening
    LEFT JOIN closed c ON c.batch_id = o.batch_id
)
, outcomes AS (
    SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS metric_date, source_name, finish.event_type AS outcome,
           CASE WHEN finish.event_type = 'succeeded' THEN finish END AS success
    FROM runs
)
SELECT metric_date, source_name, count(*) AS run_count, count(*) FILTER (outcome = 'succeeded') AS succeeded_run_count,
       count(*) FILTER (outcome = 'failed') AS failed_run_count, coalesce(sum(success.extracted_count), 0)::BIGINT AS extracted_record_count,
       coalesce(sum(success.loaded_count), 0)::BIGINT AS loaded_record_count, coalesce(sum(success.rejected_count), 0)::BIGINT AS rejected_record_count,
       max(success.committed_watermark) AS latest_committed_watermark
FROM outcomes GROUP BY ALL
