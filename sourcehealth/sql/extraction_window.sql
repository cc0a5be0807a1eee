-- Reference result of the extraction_window job, for DuckDB over the same tables.
WITH w AS (SELECT min(CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') END) AS lo, max(CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') END) AS hi FROM marketplace_orders),
c AS (SELECT source_name, max(committed_watermark) FILTER (WHERE status = 'succeeded') AS wm FROM batch_runs GROUP BY 1)
SELECT source_name,
       CASE WHEN wm IS NULL THEN timezone('UTC', w.lo) ELSE wm - INTERVAL 10 MINUTE END AS window_start,
       timezone('UTC', w.hi) AS window_end, wm IS NULL AS first_run,
       (CASE WHEN wm IS NULL THEN timezone('UTC', w.lo) ELSE wm - INTERVAL 10 MINUTE END) <= timezone('UTC', w.hi) AS window_valid
FROM c, w
