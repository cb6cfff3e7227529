WITH flagged AS (
    SELECT DISTINCT sales_order_detail_id, sales_order_id, special_offer_id,
           description IS NULL AS offer_missing,
           (order_date::DATE < start_date::DATE OR order_date::DATE > end_date::DATE) IS TRUE AS outside_dates,
           (order_qty < min_qty OR order_qty > max_qty) IS TRUE AS outside_qty,
           (unit_price_discount <> discount_pct) IS TRUE AS rate_differs,
           abs(line_total - order_qty * unit_price * (1 - unit_price_discount)) > 0.0001 AS total_differs
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    LEFT JOIN special_offer USING (special_offer_id)
)
SELECT * FROM flagged WHERE offer_missing OR outside_dates OR outside_qty OR rate_differs OR total_differs
