-- Reference result of the volume_anomaly_alerts job, for DuckDB over the same tables.
WITH daily AS (
  SELECT CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN CAST(substr(synced_at, 1, 10) AS DATE) END AS d, count(*) AS n FROM marketplace_orders WHERE CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN CAST(substr(synced_at, 1, 10) AS DATE) END IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily
), filled AS (
  SELECT cal.d, coalesce(daily.n, 0)::BIGINT AS n FROM cal LEFT JOIN daily ON daily.d = cal.d
), scored AS (
  SELECT d, n, avg(CAST(n AS DOUBLE)) OVER w AS m, count(*) OVER w AS h FROM filled
  WINDOW w AS (ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT d AS sync_date, n AS row_count, m AS trailing_mean, CASE WHEN n > 3 * m THEN 'spike' ELSE 'drop' END AS direction
FROM scored WHERE h = 7 AND (n > 3 * m OR n < m / 3)
