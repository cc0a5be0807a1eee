-- Reference result of the run_admission job, for DuckDB over the same tables.
WITH k AS (SELECT DISTINCT * FROM contract_columns WHERE contract_version = 1),
sources AS (SELECT source_name FROM column_catalog UNION SELECT source_name FROM batch_runs),
latest AS (
  SELECT DISTINCT source_name, first_value(capture_id) OVER (PARTITION BY source_name ORDER BY captured_at DESC NULLS LAST, capture_id DESC) AS capture_id
  FROM column_catalog
), counted AS (
  SELECT s.source_name, l.capture_id, (SELECT count(*) FROM k) AS expected,
         (SELECT count(*) FROM column_catalog c WHERE c.source_name = s.source_name AND c.capture_id = l.capture_id) AS observed,
         (SELECT count(*) FROM k WHERE EXISTS (
            SELECT 1 FROM column_catalog c WHERE c.source_name = s.source_name AND c.capture_id = l.capture_id
              AND c.ordinal_position IS NOT DISTINCT FROM k.ordinal_position AND c.column_name IS NOT DISTINCT FROM k.column_name AND c.data_type IS NOT DISTINCT FROM k.data_type AND c.character_maximum_length IS NOT DISTINCT FROM k.character_maximum_length AND c.numeric_precision IS NOT DISTINCT FROM k.numeric_precision AND c.numeric_scale IS NOT DISTINCT FROM k.numeric_scale AND c.datetime_precision IS NOT DISTINCT FROM k.datetime_precision AND c.is_nullable IS NOT DISTINCT FROM k.is_nullable)) AS matching
  FROM sources s LEFT JOIN latest l ON l.source_name = s.source_name
)
SELECT source_name, capture_id, expected AS expected_column_count, observed AS observed_column_count, matching AS matching_column_count,
       expected = observed AND expected = matching AS admitted
FROM counted
