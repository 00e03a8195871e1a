-- Central warehouse value by department for every reporting day, balances recomputed per day.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)),
moves AS (
    SELECT sku, day, sum(q) AS q FROM (
        SELECT sku, day, in_location AS location, quantity AS q FROM ledger WHERE direction IN (0, 2)
        UNION ALL
        SELECT sku, day, out_location, -quantity FROM ledger WHERE direction IN (1, 2)
    ) WHERE location = 5 GROUP BY sku, day
),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS day),
bal AS (
    SELECT d.day, m.sku, sum(m.q) AS qty FROM days d JOIN moves m ON m.day <= d.day + 1 GROUP BY d.day, m.sku
),
pt AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY doc_date DESC, valid_from DESC, created_at DESC, term_id DESC) AS rn
    FROM purchase_terms
    WHERE doc_series IS NOT NULL AND NOT starts_with(lower(doc_series), 'dvr') AND NOT starts_with(lower(doc_series), 'demo')
),
price AS (
    SELECT sku, round(coalesce(gross_price, 0) * (1 - coalesce(rate1, 0) * 0.01) * (1 - coalesce(rate2, 0) * 0.01)
                 * (1 - coalesce(rate3, 0) * 0.01) * (1 - coalesce(rate4, 0) * 0.01) * (1 - coalesce(rate5, 0) * 0.01), 2) AS net
    FROM pt WHERE rn = 1
),
counted AS (
    SELECT b.day, dp.name AS department, b.qty, b.qty * coalesce(pr.net, 0) AS value
    FROM bal b JOIN products p ON p.sku = b.sku
    LEFT JOIN departments dp ON dp.code = p.department
    LEFT JOIN price pr ON pr.sku = b.sku
    WHERE p.inactive = false AND b.qty <> 0
)
SELECT day, department, false AS is_total, count(*) AS item_count, CAST(round(sum(qty), 2) AS DECIMAL(18,2)) AS quantity,
       CAST(round(sum(value), 2) AS DECIMAL(18,2)) AS stock_value
FROM counted GROUP BY day, department
UNION ALL
SELECT day, 'GENEL TOPLAM', true, count(*), CAST(round(sum(qty), 2) AS DECIMAL(18,2)), CAST(round(sum(value), 2) AS DECIMAL(18,2))
FROM counted GROUP BY day
