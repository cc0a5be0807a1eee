-- Reference result of the schema_snapshot_hash job, for DuckDB over the same tables.
WITH d AS (
  SELECT capture_id, first(source_schema) AS source_schema, first(source_table) AS source_table,
         list_sort(list({'ordinal_position': ordinal_position, 'column_name': column_name, 'data_type': data_type,
                        'character_maximum_length': character_maximum_length, 'numeric_precision': numeric_precision,
                        'numeric_scale': numeric_scale, 'datetime_precision': datetime_precision, 'is_nullable': is_nullable})) AS defn
  FROM column_catalog GROUP BY capture_id)
SELECT capture_id, source_schema, source_table, CAST(len(defn) AS INTEGER) AS column_count,
       sha256(CAST(to_json(list_transform(defn, lambda x: {'character_maximum_length': x.character_maximum_length, 'column_name': x.column_name, 'data_type': x.data_type, 'datetime_precision': x.datetime_precision, 'is_nullable': x.is_nullable, 'numeric_precision': x.numeric_precision, 'numeric_scale': x.numeric_scale, 'ordinal_position': x.ordinal_position})) AS VARCHAR)) AS schema_hash
FROM d
