WITH orders AS (
    SELECT CASE WHEN regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}')
                THEN try_cast(left(synced_at, 26) AS TIMESTAMP)::DATE END AS sync_date,
           unnest(['quantity', 'original_price', 'buyer_total_amount', 'commission_fee', 'escrow_amount']) AS column_name,
           unnest([quantity::DECIMAL(18, 2), original_price, buyer_total_amount, commission_fee, escrow_amount]) AS value
    FROM marketplace_orders
), amounts AS (
    SELECT *, date_trunc('month', sync_date)::DATE AS month FROM orders WHERE sync_date IS NOT NULL AND value IS NOT NULL
), ranked AS (
    SELECT column_name, (month + INTERVAL 1 MONTH)::DATE AS month, value, count(*) OVER (PARTITION BY column_name, month) AS total,
           count(*) OVER (PARTITION BY column_name, month ORDER BY value) AS below
    FROM amounts
), bounds AS (
    SELECT DISTINCT column_name, month, min(value) AS bound
    FROM ranked, range(1, 10) AS t(k) WHERE below * 10 >= k * total GROUP BY column_name, month, k
), bins AS (
    SELECT column_name, month, unnest(range(0, count(*) + 1)) AS bin, list(bound) AS bounds FROM bounds GROUP BY column_name, month
), own AS (
    SELECT a.column_name, a.sync_date, a.month, (SELECT count(*) FROM bounds b WHERE (b.column_name, b.month) = (a.column_name, a.month) AND b.bound < a.value) AS bin
    FROM amounts a
), reference AS (
    SELECT r.column_name, r.month, (SELECT count(*) FROM bounds b WHERE (b.column_name, b.month) = (r.column_name, r.month) AND b.bound < r.value) AS bin
    FROM ranked r
), days AS (
    SELECT column_name, month, sync_date, count(*) AS value_count FROM amounts GROUP BY ALL
), shares AS (
    SELECT d.column_name, d.sync_date, d.value_count,
           greatest(0.0001::DOUBLE, (SELECT count(*) FROM own o WHERE (o.column_name, o.sync_date, o.bin) = (d.column_name, d.sync_date, b.bin)) / d.value_count) AS p,
           greatest(0.0001::DOUBLE, (SELECT count(*) FROM reference r WHERE (r.column_name, r.month, r.bin) = (d.column_name, d.month, b.bin))
                    / (SELECT count(*) FROM reference r WHERE (r.column_name, r.month) = (d.column_name, d.month))) AS q
    FROM days d JOIN bins b ON (b.column_name, b.month) = (d.column_name, d.month)
)
SELECT column_name, sync_date, value_count, sum((p - q) * ln(p / q)) AS stability_index, sum((p - q) * ln(p / q)) > 0.2 AS shifted
FROM shares GROUP BY ALL
