-- Balance of every product and location at the end of each month from its first line on.
WITH ledger AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
  ) WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
), moved AS (
  SELECT sku, in_location AS location, day, quantity FROM ledger WHERE direction IN (0, 2)
  UNION ALL
  SELECT sku, out_location, day, -quantity FROM ledger WHERE direction IN (1, 2)
), months AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
), monthly AS (
  SELECT sku, location, greatest(CAST(date_trunc('month', day) AS DATE), DATE '2025-01-01') AS month, sum(quantity) AS quantity
  FROM moved WHERE location <> 0 GROUP BY ALL
)
SELECT m.sku, m.location, months.month, CAST(sum(m.quantity) AS DECIMAL(18,2)) AS quantity
FROM monthly m JOIN months ON m.month <= months.month
GROUP BY ALL
