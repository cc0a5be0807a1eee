-- Reference result of the batch_quality_scorecard job, for DuckDB over the same tables.
WITH r AS (SELECT batch_id, status, (extraction_started_at, batch_id) AS o FROM batch_runs),
obs AS (SELECT x.batch_id, x.source_record.pkId AS k, x.source_row_hash AS h, r.status, r.o
        FROM raw_observations x JOIN r USING (batch_id) WHERE x.source_record.pkId IS NOT NULL),
touched AS (SELECT DISTINCT batch_id, k, o FROM obs),
staged AS (
  SELECT t.batch_id, t.k, count(DISTINCT x.h) AS n
  FROM touched t JOIN obs x ON x.k = t.k AND ((x.status = 'succeeded' AND x.o <= t.o) OR x.batch_id = t.batch_id)
  GROUP BY 1, 2),
c AS (SELECT batch_id, count(*) FILTER (WHERE n > 1) AS n FROM staged GROUP BY 1)
, dup AS (SELECT b.batch_id, 'batch_exact_duplicate_count' AS rule_code, 'warning' AS severity, CASE WHEN coalesce(d.n, 0) = 0 THEN 'passed' ELSE 'failed' END AS status, CAST(coalesce(d.n, 0) AS DECIMAL(38,9)) AS observed_value, CAST(0 AS DECIMAL(38,9)) AS threshold_value, CAST(coalesce(d.n, 0) AS BIGINT) AS affected_row_count
  FROM batch_runs b LEFT JOIN (SELECT batch_id, count(*) - count(DISTINCT source_row_hash) AS n FROM raw_observations GROUP BY 1) d ON d.batch_id = b.batch_id),
col AS (SELECT b.batch_id, 'masked_pkid_collision_count' AS rule_code, 'warning' AS severity, CASE WHEN coalesce(c.n, 0) = 0 THEN 'passed' ELSE 'failed' END AS status, CAST(coalesce(c.n, 0) AS DECIMAL(38,9)) AS observed_value, CAST(0 AS DECIMAL(38,9)) AS threshold_value, CAST(coalesce(c.n, 0) AS BIGINT) AS affected_row_count
  FROM batch_runs b LEFT JOIN c ON c.batch_id = b.batch_id),
fre AS (SELECT batch_id, 'source_freshness_lag_minutes' AS rule_code, 'warning' AS severity, CASE WHEN CAST(CAST(epoch_us(extraction_started_at) - epoch_us(extraction_end_synced_at) AS DECIMAL(38,9)) / 60000000 AS DECIMAL(38,9)) <= 1440 THEN 'passed' ELSE 'failed' END AS status, CAST(CAST(CAST(epoch_us(extraction_started_at) - epoch_us(extraction_end_synced_at) AS DECIMAL(38,9)) / 60000000 AS DECIMAL(38,9)) AS DECIMAL(38,9)) AS observed_value, CAST(1440 AS DECIMAL(38,9)) AS threshold_value, CAST(CASE WHEN CAST(CAST(epoch_us(extraction_started_at) - epoch_us(extraction_end_synced_at) AS DECIMAL(38,9)) / 60000000 AS DECIMAL(38,9)) <= 1440 THEN 0 ELSE 1 END AS BIGINT) AS affected_row_count
  FROM batch_runs WHERE extraction_end_synced_at IS NOT NULL),
vio AS (SELECT b.batch_id, 'batch_synced_at_window_violation_count' AS rule_code, 'error' AS severity, CASE WHEN coalesce(v.n, 0) = 0 THEN 'passed' ELSE 'failed' END AS status, CAST(coalesce(v.n, 0) AS DECIMAL(38,9)) AS observed_value, CAST(0 AS DECIMAL(38,9)) AS threshold_value, CAST(coalesce(v.n, 0) AS BIGINT) AS affected_row_count
  FROM batch_runs b LEFT JOIN (SELECT r.batch_id, count(*) FILTER (WHERE r.synced_at < b.overlap_start_synced_at OR r.synced_at > b.extraction_end_synced_at) AS n
    FROM raw_observations r JOIN batch_runs b ON b.batch_id = r.batch_id GROUP BY 1) v ON v.batch_id = b.batch_id),
rec AS (SELECT batch_id, 'batch_row_count_reconciliation' AS rule_code, 'error' AS severity, CASE WHEN (extracted_count - (loaded_count + duplicate_count + rejected_count)) = 0 THEN 'passed' ELSE 'failed' END AS status, CAST((extracted_count - (loaded_count + duplicate_count + rejected_count)) AS DECIMAL(38,9)) AS observed_value, CAST(0 AS DECIMAL(38,9)) AS threshold_value, CAST(abs(extracted_count - (loaded_count + duplicate_count + rejected_count)) AS BIGINT) AS affected_row_count
  FROM batch_runs WHERE extracted_count IS NOT NULL AND loaded_count IS NOT NULL AND duplicate_count IS NOT NULL AND rejected_count IS NOT NULL),
alls AS (SELECT * FROM dup UNION ALL SELECT * FROM col UNION ALL SELECT * FROM fre UNION ALL SELECT * FROM vio UNION ALL SELECT * FROM rec)
SELECT alls.* FROM alls WHERE batch_id IN (SELECT batch_id FROM batch_runs WHERE status = 'succeeded')
