-- Reference result of the profile_watermark_density job, for DuckDB over the same tables.
SELECT count(*)::BIGINT AS distinct_synced_at_count, min(n)::BIGINT AS min_rows_per_synced_at,
       max(n)::BIGINT AS max_rows_per_synced_at,
       CAST(round(CAST(sum(n) AS DECIMAL(38,10)) / count(*), 4) AS DECIMAL(38,4)) AS avg_rows_per_synced_at
FROM (SELECT synced_at, count(*) AS n FROM marketplace_orders WHERE synced_at IS NOT NULL GROUP BY synced_at) g
