-- Reference result of the source_high_watermark job, for DuckDB over the same tables.
SELECT max(CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') END) AS high_watermark, count(*) FILTER (WHERE (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL))::BIGINT AS valid_row_count
FROM marketplace_orders
