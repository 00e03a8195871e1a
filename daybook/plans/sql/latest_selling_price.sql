-- Each product's selling price from its newest price version with a positive selling price.
WITH r AS (
    SELECT sku, term_id, sale_price,
           row_number() OVER (PARTITION BY sku ORDER BY valid_from DESC, created_at DESC, term_id DESC) AS rn
    FROM purchase_terms WHERE sale_price > 0
)
SELECT sku, term_id, sale_price FROM r WHERE rn = 1
