-- Twenty products with the greatest net quantity sold over the whole ledger (exact totals).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (
    SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
),
per_sku AS (
    SELECT sku,
           CAST(sum(CASE WHEN direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4) THEN quantity
                         ELSE -quantity END) AS DOUBLE) AS quantity
    FROM ledger
    WHERE (direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4))
       OR (direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13))
    GROUP BY sku
)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, sku) AS INT) AS rank, sku, quantity
FROM per_sku ORDER BY quantity DESC, sku LIMIT 20
