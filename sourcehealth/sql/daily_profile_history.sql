-- Reference result of the daily_profile_history job, for DuckDB over the same tables.
SELECT d AS sync_date, count(*)::BIGINT AS row_count, count(DISTINCT pkId)::BIGINT AS distinct_pk_id_count,
       count(*) FILTER (WHERE update_time IS NULL)::BIGINT AS null_update_time_count,
       count(*) FILTER (WHERE escrow_amount < 0)::BIGINT AS negative_escrow_count,
       count(*) FILTER (WHERE shp < pay)::BIGINT AS shipped_before_pay_count,
       count(DISTINCT order_status)::BIGINT AS distinct_status_count
FROM (SELECT CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN CAST(substr(synced_at, 1, 10) AS DATE) END AS d, pkId, update_time, escrow_amount, order_status,
             CASE WHEN (regexp_full_match(shipped_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(shipped_time, 1, 4) <> '0000' AND try_strptime(substr(shipped_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN shipped_time END AS shp, CASE WHEN (regexp_full_match(pay_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(pay_time, 1, 4) <> '0000' AND try_strptime(substr(pay_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN pay_time END AS pay FROM marketplace_orders) s
WHERE d IS NOT NULL
GROUP BY d
