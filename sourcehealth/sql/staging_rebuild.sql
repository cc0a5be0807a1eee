-- Reference result of the staging_rebuild job, for DuckDB over the same tables.
WITH c AS (
  SELECT r.*, b.extraction_started_at AS t FROM raw_observations r JOIN batch_runs b USING (batch_id) WHERE b.status = 'succeeded')
SELECT source_row_hash,
       arg_min(batch_id, (t, batch_id, source_row_number, observed_at, synced_at, to_json(source_record))) AS first_seen_batch_id,
       arg_max(batch_id, (t, batch_id, source_row_number, observed_at, synced_at, to_json(source_record))) AS last_seen_batch_id,
       arg_min(observed_at, (t, batch_id, source_row_number, observed_at, synced_at, to_json(source_record))) AS first_seen_at,
       arg_max(observed_at, (t, batch_id, source_row_number, observed_at, synced_at, to_json(source_record))) AS last_seen_at,
       arg_max(synced_at, (t, batch_id, source_row_number, observed_at, synced_at, to_json(source_record))) AS synced_at,
       arg_max(source_record, (t, batch_id, source_row_number, observed_at, synced_at, to_json(source_record))) AS standardized_record
FROM c GROUP BY source_row_hash
