-- Reference result of the event_time_parse job, for DuckDB over the same tables.
SELECT synced_at AS synced_at_text, CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS sync_time, count(*)::BIGINT AS row_count
FROM marketplace_orders WHERE synced_at IS NOT NULL GROUP BY synced_at
