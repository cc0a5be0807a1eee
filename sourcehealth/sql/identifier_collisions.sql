-- Reference result of the identifier_collisions job, for DuckDB over the same tables.
WITH r AS (SELECT batch_id, status, (extraction_started_at, batch_id) AS o FROM batch_runs),
obs AS (SELECT x.batch_id, x.source_record.pkId AS k, x.source_row_hash AS h, r.status, r.o
        FROM raw_observations x JOIN r USING (batch_id) WHERE x.source_record.pkId IS NOT NULL),
touched AS (SELECT DISTINCT batch_id, k, o FROM obs),
staged AS (
  SELECT t.batch_id, t.k, count(DISTINCT x.h) AS n
  FROM touched t JOIN obs x ON x.k = t.k AND ((x.status = 'succeeded' AND x.o <= t.o) OR x.batch_id = t.batch_id)
  GROUP BY 1, 2),
c AS (SELECT batch_id, count(*) FILTER (WHERE n > 1) AS n FROM staged GROUP BY 1)
SELECT b.batch_id, 'masked_pkid_collision_count' AS rule_code, 'warning' AS severity, CASE WHEN coalesce(c.n, 0) = 0 THEN 'passed' ELSE 'failed' END AS status, CAST(coalesce(c.n, 0) AS DECIMAL(38,9)) AS observed_value, CAST(0 AS DECIMAL(38,9)) AS threshold_value, CAST(coalesce(c.n, 0) AS BIGINT) AS affected_row_count
FROM batch_runs b LEFT JOIN c ON c.batch_id = b.batch_id
