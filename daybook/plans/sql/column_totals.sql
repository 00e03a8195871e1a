-- Totals of the numeric columns of the inventory valuation (as_of 2026-06-30): the total row's
-- value when it is not NULL, else the sum of the detail rows.
WITH iv AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
    ),
    ledger AS (SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)),
    moves AS (
        SELECT sku, in_location AS location, quantity AS q FROM ledger
        WHERE direction IN (0, 2) AND day <= DATE '2026-06-30'
        UNION ALL
        SELECT sku, out_location, -quantity FROM ledger WHERE direction IN (1, 2) AND day <= DATE '2026-06-30'
    ),
    bal AS (SELECT sku, sum(q) AS qty FROM moves WHERE location = 5 GROUP BY sku),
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
        SELECT d.name AS department, b.qty, b.qty * coalesce(pr.net, 0) AS value
        FROM bal b JOIN products p ON p.sku = b.sku
        LEFT JOIN departments d ON d.code = p.department
        LEFT JOIN price pr ON pr.sku = b.sku
        WHERE p.inactive = false AND b.qty <> 0
    )
    SELECT department, false AS is_total, count(*) AS item_count, CAST(round(sum(qty), 2) AS DECIMAL(18,2)) AS quantity,
           CAST(round(sum(value), 2) AS DECIMAL(18,2)) AS stock_value
    FROM counted GROUP BY department
    UNION ALL
    SELECT 'GENEL TOPLAM', true, count(*), CAST(round(sum(qty), 2) AS DECIMAL(18,2)), CAST(round(sum(value), 2) AS DECIMAL(18,2))
    FROM counted HAVING count(*) > 0
),
t AS (
    SELECT max(item_count) FILTER (WHERE is_total) AS ti, sum(item_count) FILTER (WHERE NOT is_total) AS di,
           max(quantity) FILTER (WHERE is_total) AS tq, sum(quantity) FILTER (WHERE NOT is_total) AS dq,
           max(stock_value) FILTER (WHERE is_total) AS tv, sum(stock_value) FILTER (WHERE NOT is_total) AS dv
    FROM iv
)
SELECT 'item_count' AS column_name, CAST(coalesce(ti, di) AS DOUBLE) AS total FROM t
UNION ALL SELECT 'quantity', CAST(coalesce(tq, dq) AS DOUBLE) FROM t
UNION ALL SELECT 'stock_value', CAST(coalesce(tv, dv) AS DOUBLE) FROM t
