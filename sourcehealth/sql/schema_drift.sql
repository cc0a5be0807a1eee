-- Reference result of the schema_drift job, for DuckDB over the same tables.
WITH k AS (SELECT DISTINCT ordinal_position, column_name, data_type, character_maximum_length, numeric_precision, numeric_scale, datetime_precision, is_nullable FROM contract_columns WHERE contract_version = 1)
SELECT c.capture_id, c.ordinal_position, 'column_name' AS attribute, CAST(k.column_name AS VARCHAR) AS expected, CAST(c.column_name AS VARCHAR) AS observed
FROM column_catalog c JOIN k ON k.ordinal_position = c.ordinal_position WHERE c.column_name IS DISTINCT FROM k.column_name
UNION ALL
SELECT c.capture_id, c.ordinal_position, 'data_type' AS attribute, CAST(k.data_type AS VARCHAR) AS expected, CAST(c.data_type AS VARCHAR) AS observed
FROM column_catalog c JOIN k ON k.ordinal_position = c.ordinal_position WHERE c.data_type IS DISTINCT FROM k.data_type
UNION ALL
SELECT c.capture_id, c.ordinal_position, 'character_maximum_length' AS attribute, CAST(k.character_maximum_length AS VARCHAR) AS expected, CAST(c.character_maximum_length AS VARCHAR) AS observed
FROM column_catalog c JOIN k ON k.ordinal_position = c.ordinal_position WHERE c.character_maximum_length IS DISTINCT FROM k.character_maximum_length
UNION ALL
SELECT c.capture_id, c.ordinal_position, 'numeric_precision' AS attribute, CAST(k.numeric_precision AS VARCHAR) AS expected, CAST(c.numeric_precision AS VARCHAR) AS observed
FROM column_catalog c JOIN k ON k.ordinal_position = c.ordinal_position WHERE c.numeric_precision IS DISTINCT FROM k.numeric_precision
UNION ALL
SELECT c.capture_id, c.ordinal_position, 'numeric_scale' AS attribute, CAST(k.numeric_scale AS VARCHAR) AS expected, CAST(c.numeric_scale AS VARCHAR) AS observed
FROM column_catalog c JOIN k ON k.ordinal_position = c.ordinal_position WHERE c.numeric_scale IS DISTINCT FROM k.numeric_scale
UNION ALL
SELECT c.capture_id, c.ordinal_position, 'datetime_precision' AS attribute, CAST(k.datetime_precision AS VARCHAR) AS expected, CAST(c.datetime_precision AS VARCHAR) AS observed
FROM column_catalog c JOIN k ON k.ordinal_position = c.ordinal_position WHERE c.datetime_precision IS DISTINCT FROM k.datetime_precision
UNION ALL
SELECT c.capture_id, c.ordinal_position, 'is_nullable' AS attribute, CAST(k.is_nullable AS VARCHAR) AS expected, CAST(c.is_nullable AS VARCHAR) AS observed
FROM column_catalog c JOIN k ON k.ordinal_position = c.ordinal_position WHERE c.is_nullable IS DISTINCT FROM k.is_nullable
UNION ALL
SELECT c.capture_id, c.ordinal_position, 'column', NULL, c.column_name FROM column_catalog c
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.ordinal_position = c.ordinal_position)
UNION ALL
SELECT cap.capture_id, k.ordinal_position, 'column', k.column_name, NULL FROM (SELECT DISTINCT capture_id FROM column_catalog) cap, k
WHERE NOT EXISTS (SELECT 1 FROM column_catalog c WHERE c.capture_id = cap.capture_id AND c.ordinal_position = k.ordinal_position)
