-- Reference result of the sku_activity_mart job, for DuckDB over the same tables.
SELECT item_sku, d AS sync_date, count(*)::BIGINT AS row_count, count(DISTINCT order_sn)::BIGINT AS distinct_order_sn_count,
       count(*) FILTER (WHERE order_status = 'CANCELLED')::BIGINT AS cancelled_row_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_total
FROM (SELECT CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN CAST(substr(synced_at, 1, 10) AS DATE) END AS d, item_sku, order_sn, order_status, quantity FROM marketplace_orders) s
WHERE d IS NOT NULL
GROUP BY item_sku, d
