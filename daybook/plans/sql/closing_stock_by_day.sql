-- Net change and closing balance of every product and location on each day it moved.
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
),
d AS (
    SELECT sku, location, day, sum(qty) AS day_change FROM moves
    WHERE location IS NOT NULL AND location <> 0 GROUP BY sku, location, day
)
SELECT sku, CAST(location AS INT) AS location, day, CAST(day_change AS DECIMAL(18,2)) AS day_change,
       CAST(sum(day_change) OVER (PARTITION BY sku, location ORDER BY day) AS DECIMAL(18,2)) AS closing
FROM d
