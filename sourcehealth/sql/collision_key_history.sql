-- Reference result of the collision_key_history job, for DuckDB over the same tables.
WITH seen AS (
  SELECT source_record.pkId AS pkId, b.extraction_started_at AS started_at, b.batch_id, r.source_row_hash AS h,
         row(source_record.order_sn, source_record.shop_id, source_record.item_id, source_record.model_id, source_record.create_time)::VARCHAR AS line
  FROM raw_observations r JOIN (SELECT DISTINCT batch_id, extraction_started_at FROM batch_runs WHERE status = 'succeeded') b ON b.batch_id = r.batch_id
  WHERE source_record.pkId IS NOT NULL
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY pkId, h ORDER BY started_at, batch_id) = 1 AS new_h,
            row_number() OVER (PARTITION BY pkId, line ORDER BY started_at, batch_id) = 1 AS new_line
  FROM seen
), gained AS (
  SELECT pkId, batch_id, started_at, count(*) FILTER (WHERE new_h) AS nh, count(*) FILTER (WHERE new_line) AS nl FROM marked GROUP BY ALL
), summed AS (
  SELECT *, sum(nh) OVER w AS ah, sum(nl) OVER w AS al FROM gained WINDOW w AS (PARTITION BY pkId ORDER BY started_at, batch_id)
)
SELECT pkId, batch_id, started_at, nh AS new_fingerprint_count, ah::BIGINT AS fingerprint_count, nl AS new_line_count, al::BIGINT AS line_count,
       CASE WHEN nl > 0 AND al > 1 THEN 'collision' WHEN ah > 1 THEN 're-sync' ELSE 'new' END AS kind
FROM summed WHERE nh > 0
