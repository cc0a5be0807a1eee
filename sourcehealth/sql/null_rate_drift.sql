-- Reference result of the null_rate_drift job, for DuckDB over the same tables.
WITH per_day AS (
  SELECT CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN CAST(substr(synced_at, 1, 10) AS DATE) END AS d, count(*) AS rows,
       count(*) FILTER (WHERE "pkId" IS NULL) AS "n_pkId",
       count(*) FILTER (WHERE "user_id" IS NULL) AS "n_user_id",
       count(*) FILTER (WHERE "shop_id" IS NULL) AS "n_shop_id",
       count(*) FILTER (WHERE "order_sn" IS NULL) AS "n_order_sn",
       count(*) FILTER (WHERE "order_status" IS NULL) AS "n_order_status",
       count(*) FILTER (WHERE "create_time" IS NULL) AS "n_create_time",
       count(*) FILTER (WHERE "pay_time" IS NULL) AS "n_pay_time",
       count(*) FILTER (WHERE "shipped_time" IS NULL) AS "n_shipped_time",
       count(*) FILTER (WHERE "completed_time" IS NULL) AS "n_completed_time",
       count(*) FILTER (WHERE "cancel_reason" IS NULL) AS "n_cancel_reason",
       count(*) FILTER (WHERE "buyer_remark" IS NULL) AS "n_buyer_remark",
       count(*) FILTER (WHERE "shipping_carrier" IS NULL) AS "n_shipping_carrier",
       count(*) FILTER (WHERE "payment_method" IS NULL) AS "n_payment_method",
       count(*) FILTER (WHERE "estimated_shipping_date" IS NULL) AS "n_estimated_shipping_date",
       count(*) FILTER (WHERE "buyer_username" IS NULL) AS "n_buyer_username",
       count(*) FILTER (WHERE "recipient_name" IS NULL) AS "n_recipient_name",
       count(*) FILTER (WHERE "phone" IS NULL) AS "n_phone",
       count(*) FILTER (WHERE "full_address" IS NULL) AS "n_full_address",
       count(*) FILTER (WHERE "state" IS NULL) AS "n_state",
       count(*) FILTER (WHERE "city" IS NULL) AS "n_city",
       count(*) FILTER (WHERE "district" IS NULL) AS "n_district",
       count(*) FILTER (WHERE "country" IS NULL) AS "n_country",
       count(*) FILTER (WHERE "item_name" IS NULL) AS "n_item_name",
       count(*) FILTER (WHERE "item_sku" IS NULL) AS "n_item_sku",
       count(*) FILTER (WHERE "model_name" IS NULL) AS "n_model_name",
       count(*) FILTER (WHERE "model_sku" IS NULL) AS "n_model_sku",
       count(*) FILTER (WHERE "quantity" IS NULL) AS "n_quantity",
       count(*) FILTER (WHERE "original_price" IS NULL) AS "n_original_price",
       count(*) FILTER (WHERE "model_discounted_price" IS NULL) AS "n_model_discounted_price",
       count(*) FILTER (WHERE "item_weight" IS NULL) AS "n_item_weight",
       count(*) FILTER (WHERE "total_order_value" IS NULL) AS "n_total_order_value",
       count(*) FILTER (WHERE "buyer_total_amount" IS NULL) AS "n_buyer_total_amount",
       count(*) FILTER (WHERE "seller_discount" IS NULL) AS "n_seller_discount",
       count(*) FILTER (WHERE "platform_discount" IS NULL) AS "n_platform_discount",
       count(*) FILTER (WHERE "voucher_from_seller" IS NULL) AS "n_voucher_from_seller",
       count(*) FILTER (WHERE "voucher_from_platform" IS NULL) AS "n_voucher_from_platform",
       count(*) FILTER (WHERE "commission_fee" IS NULL) AS "n_commission_fee",
       count(*) FILTER (WHERE "service_fee" IS NULL) AS "n_service_fee",
       count(*) FILTER (WHERE "transaction_fee" IS NULL) AS "n_transaction_fee",
       count(*) FILTER (WHERE "escrow_amount" IS NULL) AS "n_escrow_amount",
       count(*) FILTER (WHERE "actual_shipping_fee" IS NULL) AS "n_actual_shipping_fee",
       count(*) FILTER (WHERE "shop_name" IS NULL) AS "n_shop_name",
       count(*) FILTER (WHERE "connection_id" IS NULL) AS "n_connection_id",
       count(*) FILTER (WHERE "region" IS NULL) AS "n_region",
       count(*) FILTER (WHERE "synced_at" IS NULL) AS "n_synced_at",
       count(*) FILTER (WHERE "raw_payload" IS NULL) AS "n_raw_payload",
       count(*) FILTER (WHERE "currency" IS NULL) AS "n_currency",
       count(*) FILTER (WHERE "order_status_raw" IS NULL) AS "n_order_status_raw",
       count(*) FILTER (WHERE "cancel_time" IS NULL) AS "n_cancel_time",
       count(*) FILTER (WHERE "fulfillment_flag" IS NULL) AS "n_fulfillment_flag",
       count(*) FILTER (WHERE "cod" IS NULL) AS "n_cod",
       count(*) FILTER (WHERE "buyer_user_id" IS NULL) AS "n_buyer_user_id",
       count(*) FILTER (WHERE "ship_by_date" IS NULL) AS "n_ship_by_date",
       count(*) FILTER (WHERE "note" IS NULL) AS "n_note",
       count(*) FILTER (WHERE "shipping_method" IS NULL) AS "n_shipping_method",
       count(*) FILTER (WHERE "package_number" IS NULL) AS "n_package_number",
       count(*) FILTER (WHERE "recipient_town" IS NULL) AS "n_recipient_town",
       count(*) FILTER (WHERE "returned_quantity" IS NULL) AS "n_returned_quantity",
       count(*) FILTER (WHERE "total_weight" IS NULL) AS "n_total_weight",
       count(*) FILTER (WHERE "estimated_shipping_fee" IS NULL) AS "n_estimated_shipping_fee",
       count(*) FILTER (WHERE "return_shipping_fee" IS NULL) AS "n_return_shipping_fee",
       count(*) FILTER (WHERE "item_id" IS NULL) AS "n_item_id",
       count(*) FILTER (WHERE "model_id" IS NULL) AS "n_model_id",
       count(*) FILTER (WHERE "zipcode" IS NULL) AS "n_zipcode",
       count(*) FILTER (WHERE "update_time" IS NULL) AS "n_update_time",
       count(*) FILTER (WHERE "buyer_cancel_reason" IS NULL) AS "n_buyer_cancel_reason",
       count(*) FILTER (WHERE "cancel_by" IS NULL) AS "n_cancel_by",
       count(*) FILTER (WHERE "product_location_id" IS NULL) AS "n_product_location_id",
       count(*) FILTER (WHERE "promotion_type" IS NULL) AS "n_promotion_type",
       count(*) FILTER (WHERE "promotion_id" IS NULL) AS "n_promotion_id",
       count(*) FILTER (WHERE "active_qty" IS NULL) AS "n_active_qty",
       count(*) FILTER (WHERE "cancel_requested_qty" IS NULL) AS "n_cancel_requested_qty",
       count(*) FILTER (WHERE "cancelled_qty" IS NULL) AS "n_cancelled_qty",
       count(*) FILTER (WHERE "return_requested_qty" IS NULL) AS "n_return_requested_qty",
       count(*) FILTER (WHERE "wholesale" IS NULL) AS "n_wholesale",
       count(*) FILTER (WHERE "add_on_deal" IS NULL) AS "n_add_on_deal",
       count(*) FILTER (WHERE "main_item" IS NULL) AS "n_main_item",
       count(*) FILTER (WHERE "add_on_deal_id" IS NULL) AS "n_add_on_deal_id",
       count(*) FILTER (WHERE "can_full_cancel_order" IS NULL) AS "n_can_full_cancel_order",
       count(*) FILTER (WHERE "can_partial_cancel_order" IS NULL) AS "n_can_partial_cancel_order",
       count(*) FILTER (WHERE "buyer_preference_for_partial_cancellation" IS NULL) AS "n_buyer_preference_for_partial_cancellation",
       count(*) FILTER (WHERE "booking_sn" IS NULL) AS "n_booking_sn",
       count(*) FILTER (WHERE "advance_package" IS NULL) AS "n_advance_package",
       count(*) FILTER (WHERE "is_primary_row" IS NULL) AS "n_is_primary_row"
  FROM marketplace_orders WHERE CASE WHEN (regexp_full_match(synced_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}') AND substr(synced_at, 1, 4) <> '0000' AND try_strptime(substr(synced_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL) THEN CAST(substr(synced_at, 1, 10) AS DATE) END IS NOT NULL GROUP BY 1),
rates AS (SELECT d, 'pkId' AS column_name, "n_pkId" AS n, rows FROM per_day
  UNION ALL SELECT d, 'user_id' AS column_name, "n_user_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'shop_id' AS column_name, "n_shop_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'order_sn' AS column_name, "n_order_sn" AS n, rows FROM per_day
  UNION ALL SELECT d, 'order_status' AS column_name, "n_order_status" AS n, rows FROM per_day
  UNION ALL SELECT d, 'create_time' AS column_name, "n_create_time" AS n, rows FROM per_day
  UNION ALL SELECT d, 'pay_time' AS column_name, "n_pay_time" AS n, rows FROM per_day
  UNION ALL SELECT d, 'shipped_time' AS column_name, "n_shipped_time" AS n, rows FROM per_day
  UNION ALL SELECT d, 'completed_time' AS column_name, "n_completed_time" AS n, rows FROM per_day
  UNION ALL SELECT d, 'cancel_reason' AS column_name, "n_cancel_reason" AS n, rows FROM per_day
  UNION ALL SELECT d, 'buyer_remark' AS column_name, "n_buyer_remark" AS n, rows FROM per_day
  UNION ALL SELECT d, 'shipping_carrier' AS column_name, "n_shipping_carrier" AS n, rows FROM per_day
  UNION ALL SELECT d, 'payment_method' AS column_name, "n_payment_method" AS n, rows FROM per_day
  UNION ALL SELECT d, 'estimated_shipping_date' AS column_name, "n_estimated_shipping_date" AS n, rows FROM per_day
  UNION ALL SELECT d, 'buyer_username' AS column_name, "n_buyer_username" AS n, rows FROM per_day
  UNION ALL SELECT d, 'recipient_name' AS column_name, "n_recipient_name" AS n, rows FROM per_day
  UNION ALL SELECT d, 'phone' AS column_name, "n_phone" AS n, rows FROM per_day
  UNION ALL SELECT d, 'full_address' AS column_name, "n_full_address" AS n, rows FROM per_day
  UNION ALL SELECT d, 'state' AS column_name, "n_state" AS n, rows FROM per_day
  UNION ALL SELECT d, 'city' AS column_name, "n_city" AS n, rows FROM per_day
  UNION ALL SELECT d, 'district' AS column_name, "n_district" AS n, rows FROM per_day
  UNION ALL SELECT d, 'country' AS column_name, "n_country" AS n, rows FROM per_day
  UNION ALL SELECT d, 'item_name' AS column_name, "n_item_name" AS n, rows FROM per_day
  UNION ALL SELECT d, 'item_sku' AS column_name, "n_item_sku" AS n, rows FROM per_day
  UNION ALL SELECT d, 'model_name' AS column_name, "n_model_name" AS n, rows FROM per_day
  UNION ALL SELECT d, 'model_sku' AS column_name, "n_model_sku" AS n, rows FROM per_day
  UNION ALL SELECT d, 'quantity' AS column_name, "n_quantity" AS n, rows FROM per_day
  UNION ALL SELECT d, 'original_price' AS column_name, "n_original_price" AS n, rows FROM per_day
  UNION ALL SELECT d, 'model_discounted_price' AS column_name, "n_model_discounted_price" AS n, rows FROM per_day
  UNION ALL SELECT d, 'item_weight' AS column_name, "n_item_weight" AS n, rows FROM per_day
  UNION ALL SELECT d, 'total_order_value' AS column_name, "n_total_order_value" AS n, rows FROM per_day
  UNION ALL SELECT d, 'buyer_total_amount' AS column_name, "n_buyer_total_amount" AS n, rows FROM per_day
  UNION ALL SELECT d, 'seller_discount' AS column_name, "n_seller_discount" AS n, rows FROM per_day
  UNION ALL SELECT d, 'platform_discount' AS column_name, "n_platform_discount" AS n, rows FROM per_day
  UNION ALL SELECT d, 'voucher_from_seller' AS column_name, "n_voucher_from_seller" AS n, rows FROM per_day
  UNION ALL SELECT d, 'voucher_from_platform' AS column_name, "n_voucher_from_platform" AS n, rows FROM per_day
  UNION ALL SELECT d, 'commission_fee' AS column_name, "n_commission_fee" AS n, rows FROM per_day
  UNION ALL SELECT d, 'service_fee' AS column_name, "n_service_fee" AS n, rows FROM per_day
  UNION ALL SELECT d, 'transaction_fee' AS column_name, "n_transaction_fee" AS n, rows FROM per_day
  UNION ALL SELECT d, 'escrow_amount' AS column_name, "n_escrow_amount" AS n, rows FROM per_day
  UNION ALL SELECT d, 'actual_shipping_fee' AS column_name, "n_actual_shipping_fee" AS n, rows FROM per_day
  UNION ALL SELECT d, 'shop_name' AS column_name, "n_shop_name" AS n, rows FROM per_day
  UNION ALL SELECT d, 'connection_id' AS column_name, "n_connection_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'region' AS column_name, "n_region" AS n, rows FROM per_day
  UNION ALL SELECT d, 'synced_at' AS column_name, "n_synced_at" AS n, rows FROM per_day
  UNION ALL SELECT d, 'raw_payload' AS column_name, "n_raw_payload" AS n, rows FROM per_day
  UNION ALL SELECT d, 'currency' AS column_name, "n_currency" AS n, rows FROM per_day
  UNION ALL SELECT d, 'order_status_raw' AS column_name, "n_order_status_raw" AS n, rows FROM per_day
  UNION ALL SELECT d, 'cancel_time' AS column_name, "n_cancel_time" AS n, rows FROM per_day
  UNION ALL SELECT d, 'fulfillment_flag' AS column_name, "n_fulfillment_flag" AS n, rows FROM per_day
  UNION ALL SELECT d, 'cod' AS column_name, "n_cod" AS n, rows FROM per_day
  UNION ALL SELECT d, 'buyer_user_id' AS column_name, "n_buyer_user_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'ship_by_date' AS column_name, "n_ship_by_date" AS n, rows FROM per_day
  UNION ALL SELECT d, 'note' AS column_name, "n_note" AS n, rows FROM per_day
  UNION ALL SELECT d, 'shipping_method' AS column_name, "n_shipping_method" AS n, rows FROM per_day
  UNION ALL SELECT d, 'package_number' AS column_name, "n_package_number" AS n, rows FROM per_day
  UNION ALL SELECT d, 'recipient_town' AS column_name, "n_recipient_town" AS n, rows FROM per_day
  UNION ALL SELECT d, 'returned_quantity' AS column_name, "n_returned_quantity" AS n, rows FROM per_day
  UNION ALL SELECT d, 'total_weight' AS column_name, "n_total_weight" AS n, rows FROM per_day
  UNION ALL SELECT d, 'estimated_shipping_fee' AS column_name, "n_estimated_shipping_fee" AS n, rows FROM per_day
  UNION ALL SELECT d, 'return_shipping_fee' AS column_name, "n_return_shipping_fee" AS n, rows FROM per_day
  UNION ALL SELECT d, 'item_id' AS column_name, "n_item_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'model_id' AS column_name, "n_model_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'zipcode' AS column_name, "n_zipcode" AS n, rows FROM per_day
  UNION ALL SELECT d, 'update_time' AS column_name, "n_update_time" AS n, rows FROM per_day
  UNION ALL SELECT d, 'buyer_cancel_reason' AS column_name, "n_buyer_cancel_reason" AS n, rows FROM per_day
  UNION ALL SELECT d, 'cancel_by' AS column_name, "n_cancel_by" AS n, rows FROM per_day
  UNION ALL SELECT d, 'product_location_id' AS column_name, "n_product_location_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'promotion_type' AS column_name, "n_promotion_type" AS n, rows FROM per_day
  UNION ALL SELECT d, 'promotion_id' AS column_name, "n_promotion_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'active_qty' AS column_name, "n_active_qty" AS n, rows FROM per_day
  UNION ALL SELECT d, 'cancel_requested_qty' AS column_name, "n_cancel_requested_qty" AS n, rows FROM per_day
  UNION ALL SELECT d, 'cancelled_qty' AS column_name, "n_cancelled_qty" AS n, rows FROM per_day
  UNION ALL SELECT d, 'return_requested_qty' AS column_name, "n_return_requested_qty" AS n, rows FROM per_day
  UNION ALL SELECT d, 'wholesale' AS column_name, "n_wholesale" AS n, rows FROM per_day
  UNION ALL SELECT d, 'add_on_deal' AS column_name, "n_add_on_deal" AS n, rows FROM per_day
  UNION ALL SELECT d, 'main_item' AS column_name, "n_main_item" AS n, rows FROM per_day
  UNION ALL SELECT d, 'add_on_deal_id' AS column_name, "n_add_on_deal_id" AS n, rows FROM per_day
  UNION ALL SELECT d, 'can_full_cancel_order' AS column_name, "n_can_full_cancel_order" AS n, rows FROM per_day
  UNION ALL SELECT d, 'can_partial_cancel_order' AS column_name, "n_can_partial_cancel_order" AS n, rows FROM per_day
  UNION ALL SELECT d, 'buyer_preference_for_partial_cancellation' AS column_name, "n_buyer_preference_for_partial_cancellation" AS n, rows FROM per_day
  UNION ALL SELECT d, 'booking_sn' AS column_name, "n_booking_sn" AS n, rows FROM per_day
  UNION ALL SELECT d, 'advance_package' AS column_name, "n_advance_package" AS n, rows FROM per_day
  UNION ALL SELECT d, 'is_primary_row' AS column_name, "n_is_primary_row" AS n, rows FROM per_day),
w AS (SELECT *, lag(n) OVER days AS last_n, lag(rows) OVER days AS last_rows FROM rates WINDOW days AS (PARTITION BY column_name ORDER BY d))
SELECT d AS sync_date, column_name, n::DOUBLE / rows AS null_rate, last_n::DOUBLE / last_rows AS previous_rate FROM w
-- Compared in whole numbers: a move of exactly 0.05 does not exceed it.
WHERE 20 * abs(n::HUGEINT * last_rows - last_n::HUGEINT * rows) > rows::HUGEINT * last_rows
