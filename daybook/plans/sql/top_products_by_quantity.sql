-- Yesterday's five best sellers by counter quantity (as_of 2026-06-30).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)),
per AS (
    SELECT l.sku, p.name AS product, p.unit, p.department, p.main_group, sum(l.quantity) AS q,
           sum(l.quantity * (l.amount - l.discount)) AS rev
    FROM ledger l JOIN products p ON p.sku = l.sku
    WHERE l.day = DATE '2026-06-29' AND l.direction = 1 AND l.kind = 1 AND l.doc_type IN (1, 4)
      AND p.name IS NOT NULL
      AND NOT starts_with(lower(p.name), lower('Tanım')) AND NOT starts_with(lower(p.name), 'srf')
      AND NOT starts_with(lower(p.name), 'iptal') AND NOT starts_with(lower(p.name), 'toptan gross')
    GROUP BY ALL
),
top AS (SELECT *, row_number() OVER (ORDER BY q DESC NULLS LAST, sku) AS rk FROM per)
SELECT CAST(rk AS INT) AS rank, d.name AS department, m.name AS main_group, t.sku, product, unit,
       CAST(round(q, 2) AS DECIMAL(18,2)) AS quantity, CAST(round(rev, 2) AS DECIMAL(18,2)) AS revenue
FROM top t LEFT JOIN departments d ON d.code = t.department LEFT JOIN main_groups m ON m.code = t.main_group
WHERE rk <= 5
