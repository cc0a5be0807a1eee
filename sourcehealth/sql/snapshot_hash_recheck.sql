-- Reference result of the snapshot_hash_recheck job, for DuckDB over the same tables.
WITH s AS (SELECT batch_id, source_schema, source_table, schema_hash, column_count,
                  sha256(CAST(to_json(list_transform(schema_definition, lambda x: {'character_maximum_length': x.character_maximum_length, 'column_name': x.column_name, 'data_type': x.data_type, 'datetime_precision': x.datetime_precision, 'is_nullable': x.is_nullable, 'numeric_precision': x.numeric_precision, 'numeric_scale': x.numeric_scale, 'ordinal_position': x.ordinal_position})) AS VARCHAR)) AS h,
                  len(schema_definition) AS n FROM schema_snapshots)
SELECT batch_id, source_schema, source_table, schema_hash = h AS hash_matches, column_count = n AS count_matches
FROM s WHERE schema_hash <> h OR column_count <> n
