-- Open order lines before 2026-06-30 with names and the stock at the ordering warehouse.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (
    SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE) AND day <= DATE '2026-06-30'
),
held AS (
    SELECT sku, location, sum(qty) AS qty FROM (
        SELECT sku, in_location AS location, quantity AS qty FROM ledger WHERE direction IN (0, 2)
        UNION ALL
        SELECT sku, out_location, -quantity FROM ledger WHERE direction IN (1, 2)
    ) GROUP BY sku, location
)
SELECT o.order_line_id, p.name AS product, l.name AS store,
       CAST(o.ordered - coalesce(o.delivered, 0) AS DECIMAL(18,2)) AS remaining,
       CAST(coalesce(h.qty, 0) AS DECIMAL(18,2)) AS depot_stock
FROM transfer_orders o
LEFT JOIN products p ON p.sku = o.sku
LEFT JOIN locations l ON l.location = o.to_location
LEFT JOIN held h ON h.sku = o.sku AND h.location = o.from_location
WHERE o.day < DATE '2026-06-30' AND coalesce(o.closed, false) = false AND o.ordered > coalesce(o.delivered, 0)
