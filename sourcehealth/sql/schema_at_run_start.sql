WITH contract AS (
    SELECT DISTINCT * FROM contract_columns WHERE contract_version = 1
), captures AS (
    SELECT c.source_name, c.capture_id, max(c.captured_at) AS captured_at,
           count(*) = (SELECT count(*) FROM contract) AND count(DISTINCT k.ordinal_position) = (SELECT count(*) FROM contract) AS kept
    FROM column_catalog c LEFT JOIN contract k ON
        (c.ordinal_position, c.column_name, c.data_type, c.is_nullable) = (k.ordinal_position, k.column_name, k.data_type, k.is_nullable)
        AND c.character_maximum_length IS NOT DISTINCT FROM k.character_maximum_length
        AND c.numeric_precision IS NOT DISTINCT FROM k.numeric_precision AND c.numeric_scale IS NOT DISTINCT FROM k.numeric_scale
        AND c.datetime_precision IS NOT DISTINCT FROM k.datetime_precision
    GROUP BY ALL
)
SELECT r.batch_id, r.source_name, r.status, c.capture_id, c.captured_at, c.kept AS schema_kept
FROM batch_runs r LEFT JOIN captures c ON c.source_name = r.source_name AND c.captured_at <= r.extraction_started_at
QUALIFY row_number() OVER (PARTITION BY r.batch_id ORDER BY c.captured_at DESC NULLS LAST, c.capture_id DESC) = 1
