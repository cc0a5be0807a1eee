-- Reference result of the profile_numeric_ranges job, for DuckDB over the same tables.
SELECT min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       min(original_price) AS min_original_price, max(original_price) AS max_original_price,
       min(buyer_total_amount) AS min_buyer_total_amount, max(buyer_total_amount) AS max_buyer_total_amount,
       min(commission_fee) AS min_commission_fee, max(commission_fee) AS max_commission_fee,
       min(escrow_amount) AS min_escrow_amount, max(escrow_amount) AS max_escrow_amount,
       count(*) FILTER (WHERE quantity <= 0)::BIGINT AS nonpositive_quantity_count,
       count(*) FILTER (WHERE original_price < 0)::BIGINT AS negative_original_price_count,
       count(*) FILTER (WHERE buyer_total_amount < 0)::BIGINT AS negative_buyer_total_count,
       count(*) FILTER (WHERE commission_fee < 0)::BIGINT AS negative_commission_fee_count,
       count(*) FILTER (WHERE escrow_amount < 0)::BIGINT AS negative_escrow_amount_count
FROM marketplace_orders
