-- Reference result of the ledger_store_reconciliation job, for DuckDB over the same tables.
WITH r AS (SELECT batch_id, count(*) AS n FROM raw_observations GROUP BY 1),
q AS (SELECT batch_id, count(*) AS n FROM rejected_rows GROUP BY 1)
SELECT b.batch_id, coalesce(r.n, 0)::BIGINT AS raw_rows, coalesce(q.n, 0)::BIGINT AS quarantined_rows,
       b.loaded_count - coalesce(r.n, 0) AS loaded_difference, b.rejected_count - coalesce(q.n, 0) AS rejected_difference,
       coalesce(b.loaded_count - coalesce(r.n, 0) = 0 AND b.rejected_count - coalesce(q.n, 0) = 0, false) AS matches
FROM batch_runs b LEFT JOIN r ON r.batch_id = b.batch_id LEFT JOIN q ON q.batch_id = b.batch_id
