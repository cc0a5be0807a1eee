-- Reference result of the profile_status_distribution job, for DuckDB over the same tables.
SELECT coalesce(status, '<NULL>') AS order_status, row_count
FROM (SELECT order_status AS status, count(*)::BIGINT AS row_count FROM marketplace_orders GROUP BY order_status)
ORDER BY row_count DESC, 1
