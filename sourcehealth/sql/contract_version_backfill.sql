-- Reference result of the contract_version_backfill job, for DuckDB over the same tables.
SELECT batch_id, CAST(coalesce(hash_contract_version, 1) AS SMALLINT) AS hash_contract_version,
       coalesce(hash_contract_version, 1) > 0 AS version_valid
FROM batch_runs
