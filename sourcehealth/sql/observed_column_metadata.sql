-- Reference result of the observed_column_metadata job, for DuckDB over the same tables.
WITH latest AS (
  SELECT source_name, source_schema, source_table, arg_max(capture_id, (captured_at, capture_id)) AS capture_id
  FROM column_catalog GROUP BY 1, 2, 3)
SELECT c.source_name, c.source_schema, c.source_table, c.capture_id, c.captured_at, c.ordinal_position, c.column_name,
       c.data_type, c.character_maximum_length, c.numeric_precision, c.numeric_scale, c.datetime_precision, c.is_nullable
FROM column_catalog c JOIN latest l USING (source_name, source_schema, source_table, capture_id)
