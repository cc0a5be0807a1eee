-- Reference result of the profile_identifier_groups job, for DuckDB over the same tables.
SELECT 'pkId' AS identifier_name,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicated_value_count,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicated_groups,
       coalesce(max(n), 0)::BIGINT AS largest_group_size
FROM (SELECT pkId, count(*) AS n FROM marketplace_orders WHERE pkId IS NOT NULL GROUP BY pkId) g
UNION ALL
SELECT 'order_sn' AS identifier_name,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicated_value_count,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicated_groups,
       coalesce(max(n), 0)::BIGINT AS largest_group_size
FROM (SELECT order_sn, count(*) AS n FROM marketplace_orders WHERE order_sn IS NOT NULL GROUP BY order_sn) g
