-- Reference result of the profile_volume job, for DuckDB over the same tables.
SELECT count(*)::BIGINT AS total_rows,
       count(DISTINCT pkId)::BIGINT AS distinct_pk_id_count,
       count(DISTINCT order_sn)::BIGINT AS distinct_order_sn_count,
       count(*) FILTER (WHERE update_time IS NULL)::BIGINT AS null_update_time_count,
       count(DISTINCT update_time)::BIGINT AS distinct_update_time_count,
       count(*) FILTER (WHERE synced_at IS NULL)::BIGINT AS null_synced_at_count,
       count(DISTINCT synced_at)::BIGINT AS distinct_synced_at_count,
       min(vc) AS min_create_time, max(vc) AS max_create_time,
       min(vs) AS min_synced_at, max(vs) AS max_synced_at,
       count(*) FILTER (WHERE vs < vc)::BIGINT AS synced_before_create_count
FROM (SELECT pkId, order_sn, update_time, synced_at, CASE WHEN (regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(create_time, 1, 4) <> '0000' AND try_strptime(substr(create_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN create_time END AS vc, CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN synced_at END AS vs
      FROM marketplace_orders) s
