-- Reference result of the drifted_run_impact job, for DuckDB over the same tables.
WITH k AS (SELECT DISTINCT * FROM contract_columns WHERE contract_version = 1),
snap AS (SELECT row_number() OVER () AS id, batch_id, schema_definition FROM schema_snapshots),
cells AS (SELECT id, unnest(schema_definition) AS c FROM snap),
matching AS (SELECT cells.id, count(DISTINCT k.ordinal_position) AS n FROM cells JOIN k ON k.ordinal_position IS NOT DISTINCT FROM cells.c.ordinal_position AND k.column_name IS NOT DISTINCT FROM cells.c.column_name AND k.data_type IS NOT DISTINCT FROM cells.c.data_type AND k.character_maximum_length IS NOT DISTINCT FROM cells.c.character_maximum_length AND k.numeric_precision IS NOT DISTINCT FROM cells.c.numeric_precision AND k.numeric_scale IS NOT DISTINCT FROM cells.c.numeric_scale AND k.datetime_precision IS NOT DISTINCT FROM cells.c.datetime_precision AND k.is_nullable IS NOT DISTINCT FROM cells.c.is_nullable GROUP BY 1),
broken AS (
  SELECT DISTINCT batch_id FROM snap LEFT JOIN matching USING (id)
  WHERE coalesce(len(schema_definition), 0) <> (SELECT count(*) FROM k) OR coalesce(n, 0) <> (SELECT count(*) FROM k)
), drifted AS (SELECT * FROM batch_runs WHERE status = 'succeeded' AND batch_id IN (FROM broken)),
confirmed AS (
  SELECT DISTINCT source_row_hash FROM raw_observations
  WHERE batch_id IN (SELECT batch_id FROM batch_runs WHERE status = 'succeeded' AND batch_id NOT IN (FROM broken WHERE batch_id IS NOT NULL))
), loaded AS (
  SELECT r.batch_id, count(*) AS n, count(DISTINCT r.source_row_hash) AS hashes,
         count(DISTINCT r.source_row_hash) FILTER (WHERE c.source_row_hash IS NULL) AS unconfirmed
  FROM raw_observations r LEFT JOIN confirmed c ON c.source_row_hash = r.source_row_hash GROUP BY 1
)
SELECT d.batch_id, d.source_name, d.overlap_start_synced_at AS window_start, d.extraction_end_synced_at AS window_end,
       coalesce(n, 0)::BIGINT AS observed_rows, coalesce(hashes, 0)::BIGINT AS distinct_hashes, coalesce(unconfirmed, 0)::BIGINT AS unconfirmed_hashes
FROM drifted d LEFT JOIN loaded l ON l.batch_id = d.batch_id
