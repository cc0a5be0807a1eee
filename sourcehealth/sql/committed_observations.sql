-- Reference result of the committed_observations job, for DuckDB over the same tables.
SELECT r.* FROM raw_observations r WHERE r.batch_id IN (SELECT batch_id FROM batch_runs WHERE status = 'succeeded')
