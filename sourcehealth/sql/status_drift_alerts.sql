-- Reference result of the status_drift_alerts job, for DuckDB over the same tables.
WITH ds AS (
  SELECT DISTINCT CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN CAST(substr(synced_at, 1, 10) AS DATE) END AS d, coalesce(order_status, '<NULL>') AS s FROM marketplace_orders
  WHERE CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN CAST(substr(synced_at, 1, 10) AS DATE) END IS NOT NULL
), days AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT d FROM ds) x
)
SELECT days.d AS sync_date, ds.s AS order_status, 'new' AS change, days.p AS previous_date
FROM days JOIN ds ON ds.d = days.d
WHERE days.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ds q WHERE q.d = days.p AND q.s = ds.s)
UNION ALL
SELECT days.d, ds.s, 'vanished', days.p
FROM days JOIN ds ON ds.d = days.p
WHERE days.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ds q WHERE q.d = days.d AND q.s = ds.s)
