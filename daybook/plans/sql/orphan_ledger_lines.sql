-- Ledger product codes that match no product exactly, with their lines, quantity and amount.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (
    SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
)
SELECT sku, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(quantity) AS DECIMAL(18,2)) AS quantity,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM ledger l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = l.sku)
GROUP BY sku
