-- Reference result of the column_order_check job, for DuckDB over the same tables.
WITH k AS (SELECT DISTINCT ordinal_position, column_name FROM contract_columns WHERE contract_version = 1),
n AS (SELECT count(*) AS expected FROM k),
cap AS (SELECT capture_id, count(*) AS observed_count FROM column_catalog GROUP BY 1),
bad_rows AS (SELECT c.capture_id, min(c.ordinal_position) AS p FROM column_catalog c
             WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.ordinal_position = c.ordinal_position AND k.column_name = c.column_name) GROUP BY 1),
missing AS (SELECT cap.capture_id, min(k.ordinal_position) AS p FROM cap, k
            WHERE NOT EXISTS (SELECT 1 FROM column_catalog c WHERE c.capture_id = cap.capture_id
                              AND c.ordinal_position = k.ordinal_position AND c.column_name = k.column_name) GROUP BY 1)
SELECT cap.capture_id, cap.observed_count::BIGINT AS observed_count, cap.observed_count = n.expected AS count_matches,
       CAST(CASE WHEN cap.observed_count = n.expected THEN least(b.p, m.p) END AS INTEGER) AS first_mismatch_position,
       cap.observed_count = n.expected AND least(b.p, m.p) IS NULL AS passed
FROM cap CROSS JOIN n LEFT JOIN bad_rows b USING (capture_id) LEFT JOIN missing m USING (capture_id)
