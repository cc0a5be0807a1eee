-- Reference result of the numeric_range_drift job, for DuckDB over the same tables.
WITH valid AS (
  SELECT CAST(substr(synced_at, 1, 10) AS DATE) AS sync_date, quantity, original_price, buyer_total_amount, commission_fee, escrow_amount
  FROM marketplace_orders
  WHERE (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)
), cells AS (
  SELECT sync_date, 'quantity' AS column_name, CAST(quantity AS DECIMAL(18, 2)) AS v FROM valid
  UNION ALL SELECT sync_date, 'original_price', original_price FROM valid
  UNION ALL SELECT sync_date, 'buyer_total_amount', buyer_total_amount FROM valid
  UNION ALL SELECT sync_date, 'commission_fee', commission_fee FROM valid
  UNION ALL SELECT sync_date, 'escrow_amount', escrow_amount FROM valid
), daily AS (
  SELECT sync_date, column_name, min(v) AS lo, max(v) AS hi, row_number() OVER (PARTITION BY column_name ORDER BY sync_date) AS n
  FROM cells WHERE v IS NOT NULL GROUP BY sync_date, column_name
), judged AS (
  SELECT d.sync_date, d.column_name, d.lo, d.hi, min(p.lo) AS plo, max(p.hi) AS phi
  FROM daily d JOIN daily p ON p.column_name = d.column_name AND p.n BETWEEN d.n - 7 AND d.n - 1
  WHERE d.n > 7 GROUP BY ALL
)
SELECT sync_date, column_name, lo AS min_value, hi AS max_value, plo AS previous_min, phi AS previous_max,
       hi - phi > phi - plo AS above_range, plo - lo > phi - plo AS below_range
FROM judged WHERE hi - phi > phi - plo OR plo - lo > phi - plo
