WITH staged AS (
    SELECT DISTINCT pkId, order_sn, order_status, shop_id, item_id, model_id, quantity, buyer_total_amount, escrow_amount, update_time, synced_at
    FROM staged_orders
), reached AS (
    SELECT max(synced_at) AS latest FROM staged
    WHERE regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND try_cast(left(synced_at, 26) AS TIMESTAMP) IS NOT NULL
), due AS (
    SELECT DISTINCT pkId, order_sn, order_status, shop_id, item_id, model_id, quantity, buyer_total_amount, escrow_amount, update_time, synced_at
    FROM marketplace_orders
    WHERE len(list_filter([create_time, pay_time, shipped_time, completed_time, synced_at, cancel_time, ship_by_date, update_time],
              lambda t: t IS NOT NULL AND NOT (regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}')
                                               AND try_cast(left(t, 26) AS TIMESTAMP) IS NOT NULL))) = 0
      AND synced_at <= (SELECT latest FROM reached)
)
(SELECT *, 'missing' AS difference FROM due EXCEPT SELECT *, 'missing' FROM staged)
UNION ALL
(SELECT *, 'surplus' FROM staged EXCEPT SELECT *, 'surplus' FROM due)
