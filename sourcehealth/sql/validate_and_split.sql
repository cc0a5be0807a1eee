-- Reference result of the validate_and_split job, for DuckDB over the same tables.
WITH s AS (SELECT synced_at, CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS ts,
                  (create_time IS NOT NULL AND NOT (regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(create_time, 1, 4) <> '0000' AND try_strptime(substr(create_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)) OR (pay_time IS NOT NULL AND NOT (regexp_full_match(pay_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(pay_time, 1, 4) <> '0000' AND try_strptime(substr(pay_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)) OR (shipped_time IS NOT NULL AND NOT (regexp_full_match(shipped_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(shipped_time, 1, 4) <> '0000' AND try_strptime(substr(shipped_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)) OR (completed_time IS NOT NULL AND NOT (regexp_full_match(completed_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(completed_time, 1, 4) <> '0000' AND try_strptime(substr(completed_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)) OR (synced_at IS NOT NULL AND NOT (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)) OR (cancel_time IS NOT NULL AND NOT (regexp_full_match(cancel_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(cancel_time, 1, 4) <> '0000' AND try_strptime(substr(cancel_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)) OR (ship_by_date IS NOT NULL AND NOT (regexp_full_match(ship_by_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(ship_by_date, 1, 4) <> '0000' AND try_strptime(substr(ship_by_date, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)) OR (update_time IS NOT NULL AND NOT (regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(update_time, 1, 4) <> '0000' AND try_strptime(substr(update_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)) AS bad FROM marketplace_orders),
w AS (SELECT min(ts) AS lo, max(ts) AS hi FROM s),
x AS (SELECT s.* FROM s, w WHERE (s.ts BETWEEN w.lo AND w.hi) OR (s.synced_at IS NOT NULL AND s.ts IS NULL))
SELECT count(*)::BIGINT AS extracted_count, count(*) FILTER (WHERE NOT bad)::BIGINT AS loaded_count,
       count(*) FILTER (WHERE bad)::BIGINT AS rejected_count FROM x
