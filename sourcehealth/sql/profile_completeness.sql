-- Reference result of the profile_completeness job, for DuckDB over the same tables.
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE pkId IS NULL)::BIGINT AS null_pk_id_count,
       count(*) FILTER (WHERE order_sn IS NULL)::BIGINT AS null_order_sn_count,
       count(*) FILTER (WHERE order_status IS NULL)::BIGINT AS null_order_status_count,
       count(*) FILTER (WHERE create_time IS NULL)::BIGINT AS null_create_time_count,
       count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS null_quantity_count,
       count(*) FILTER (WHERE item_sku IS NULL)::BIGINT AS null_item_sku_count,
       count(*) FILTER (WHERE synced_at IS NULL)::BIGINT AS null_synced_at_count
FROM marketplace_orders
