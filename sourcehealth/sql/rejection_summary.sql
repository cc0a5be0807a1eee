-- Reference result of the rejection_summary job, for DuckDB over the same tables.
SELECT CAST(timezone('UTC', rejected_at) AS DATE) AS rejection_date, rule_code, count(*)::BIGINT AS rejected_count,
       count(DISTINCT batch_id)::BIGINT AS batch_count, count(source_row_hash)::BIGINT AS hashed_count
FROM rejected_rows GROUP BY 1, 2
