SELECT special_offer_id AS bk_spec_offer_id, description AS special_offer_desc, discount_pct,
       offer_type AS special_offer_type, category AS special_offer_category,
       start_date::DATE AS start_date, end_date::DATE AS end_date, min_qty, max_qty
FROM special_offer
