-- Reference result of the batch_novelty job, for DuckDB over the same tables.
WITH ok AS (SELECT batch_id, extraction_started_at FROM batch_runs WHERE status = 'succeeded'),
obs AS (SELECT r.batch_id, r.source_row_hash, ok.extraction_started_at AS t FROM raw_observations r JOIN ok USING (batch_id)),
first AS (SELECT source_row_hash, min((t, batch_id)) AS fo FROM obs GROUP BY 1),
pairs AS (SELECT DISTINCT batch_id, source_row_hash, t FROM obs)
SELECT b.batch_id, b.observed_rows, b.distinct_hashes, n.new_hashes,
       b.distinct_hashes - n.new_hashes AS reingested_hashes, b.observed_rows - b.distinct_hashes AS within_batch_repeats
FROM (SELECT batch_id, count(*)::BIGINT AS observed_rows, count(DISTINCT source_row_hash)::BIGINT AS distinct_hashes FROM obs GROUP BY 1) b
JOIN (SELECT p.batch_id, count(*) FILTER (WHERE (p.t, p.batch_id) = f.fo)::BIGINT AS new_hashes
      FROM pairs p JOIN first f USING (source_row_hash) GROUP BY 1) n USING (batch_id)
