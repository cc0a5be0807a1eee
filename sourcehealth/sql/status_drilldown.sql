WITH orders AS (
    SELECT CASE WHEN regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}')
                THEN try_cast(left(synced_at, 26) AS TIMESTAMP)::DATE END AS sync_date, country, order_status, shop_id
    FROM marketplace_orders
)
SELECT sync_date, country, order_status, grouping(sync_date) = 0 AS by_date, grouping(country) = 0 AS by_country,
       grouping(order_status) = 0 AS by_status, count(*) AS row_count, count(DISTINCT shop_id) AS distinct_shop_count
FROM orders GROUP BY CUBE (sync_date, country, order_status)
