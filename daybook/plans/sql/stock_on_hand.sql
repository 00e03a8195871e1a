-- Balance of every product at every location through 2026-06-30.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (
    SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
),
moves AS (
    SELECT sku, in_location AS location, day, quantity AS qty FROM ledger WHERE direction IN (0, 2)
    UNION ALL
    SELECT sku, out_location, day, -quantity FROM ledger WHERE direction IN (1, 2)
)
SELECT sku, CAST(location AS INT) AS location, CAST(sum(qty) AS DECIMAL(18,2)) AS quantity
FROM moves WHERE location IS NOT NULL AND location <> 0 AND day <= DATE '2026-06-30'
GROUP BY sku, location
