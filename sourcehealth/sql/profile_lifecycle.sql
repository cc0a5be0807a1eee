-- Reference result of the profile_lifecycle job, for DuckDB over the same tables.
SELECT count(*) FILTER (WHERE pay < cre)::BIGINT AS pay_before_create_count,
       count(*) FILTER (WHERE shp < pay)::BIGINT AS shipped_before_pay_count,
       count(*) FILTER (WHERE cmp < shp)::BIGINT AS completed_before_shipped_count,
       count(*) FILTER (WHERE upd < cre)::BIGINT AS update_before_create_count
FROM (SELECT CASE WHEN (regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(create_time, 1, 4) <> '0000' AND try_strptime(substr(create_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN create_time END AS cre, CASE WHEN (regexp_full_match(pay_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(pay_time, 1, 4) <> '0000' AND try_strptime(substr(pay_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN pay_time END AS pay, CASE WHEN (regexp_full_match(shipped_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(shipped_time, 1, 4) <> '0000' AND try_strptime(substr(shipped_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN shipped_time END AS shp,
             CASE WHEN (regexp_full_match(completed_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(completed_time, 1, 4) <> '0000' AND try_strptime(substr(completed_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN completed_time END AS cmp, CASE WHEN (regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(update_time, 1, 4) <> '0000' AND try_strptime(substr(update_time, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN update_time END AS upd FROM marketplace_orders) s
