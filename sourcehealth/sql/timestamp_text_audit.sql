-- Reference result of the timestamp_text_audit job, for DuckDB over the same tables.
SELECT 'create_time' AS column_name, count(*) FILTER (WHERE create_time IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE create_time IS NOT NULL AND (regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(create_time, 1, 4) <> '0000' AND try_strptime(substr(create_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_count,
       count(*) FILTER (WHERE create_time IS NOT NULL AND NOT (regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(create_time, 1, 4) <> '0000' AND try_strptime(substr(create_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS invalid_count
FROM marketplace_orders
UNION ALL
SELECT 'pay_time' AS column_name, count(*) FILTER (WHERE pay_time IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE pay_time IS NOT NULL AND (regexp_full_match(pay_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(pay_time, 1, 4) <> '0000' AND try_strptime(substr(pay_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_count,
       count(*) FILTER (WHERE pay_time IS NOT NULL AND NOT (regexp_full_match(pay_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(pay_time, 1, 4) <> '0000' AND try_strptime(substr(pay_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS invalid_count
FROM marketplace_orders
UNION ALL
SELECT 'shipped_time' AS column_name, count(*) FILTER (WHERE shipped_time IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE shipped_time IS NOT NULL AND (regexp_full_match(shipped_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(shipped_time, 1, 4) <> '0000' AND try_strptime(substr(shipped_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_count,
       count(*) FILTER (WHERE shipped_time IS NOT NULL AND NOT (regexp_full_match(shipped_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(shipped_time, 1, 4) <> '0000' AND try_strptime(substr(shipped_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS invalid_count
FROM marketplace_orders
UNION ALL
SELECT 'completed_time' AS column_name, count(*) FILTER (WHERE completed_time IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE completed_time IS NOT NULL AND (regexp_full_match(completed_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(completed_time, 1, 4) <> '0000' AND try_strptime(substr(completed_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_count,
       count(*) FILTER (WHERE completed_time IS NOT NULL AND NOT (regexp_full_match(completed_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(completed_time, 1, 4) <> '0000' AND try_strptime(substr(completed_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS invalid_count
FROM marketplace_orders
UNION ALL
SELECT 'synced_at' AS column_name, count(*) FILTER (WHERE synced_at IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE synced_at IS NOT NULL AND (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_count,
       count(*) FILTER (WHERE synced_at IS NOT NULL AND NOT (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS invalid_count
FROM marketplace_orders
UNION ALL
SELECT 'cancel_time' AS column_name, count(*) FILTER (WHERE cancel_time IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE cancel_time IS NOT NULL AND (regexp_full_match(cancel_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(cancel_time, 1, 4) <> '0000' AND try_strptime(substr(cancel_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_count,
       count(*) FILTER (WHERE cancel_time IS NOT NULL AND NOT (regexp_full_match(cancel_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(cancel_time, 1, 4) <> '0000' AND try_strptime(substr(cancel_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS invalid_count
FROM marketplace_orders
UNION ALL
SELECT 'ship_by_date' AS column_name, count(*) FILTER (WHERE ship_by_date IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE ship_by_date IS NOT NULL AND (regexp_full_match(ship_by_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(ship_by_date, 1, 4) <> '0000' AND try_strptime(substr(ship_by_date, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_count,
       count(*) FILTER (WHERE ship_by_date IS NOT NULL AND NOT (regexp_full_match(ship_by_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(ship_by_date, 1, 4) <> '0000' AND try_strptime(substr(ship_by_date, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS invalid_count
FROM marketplace_orders
UNION ALL
SELECT 'update_time' AS column_name, count(*) FILTER (WHERE update_time IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE update_time IS NOT NULL AND (regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(update_time, 1, 4) <> '0000' AND try_strptime(substr(update_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_count,
       count(*) FILTER (WHERE update_time IS NOT NULL AND NOT (regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(update_time, 1, 4) <> '0000' AND try_strptime(substr(update_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS invalid_count
FROM marketplace_orders
