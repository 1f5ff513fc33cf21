-- Catalogue attributes from brand, item and a 0.55 cost ratio.
SELECT product_id, brand || ' ' || subcategory AS product_name, subcategory,
       round(unit_price * 0.55, 2)::DECIMAL(10,2) AS cost_price
FROM wh_products
