-- Days of stock cover by category and location role (as_of 2026-06-30).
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
bal AS (
    SELECT sku,
           sum(q) FILTER (WHERE location BETWEEN 101 AND 105) AS sq,
           sum(q) FILTER (WHERE location = 5) AS dq,
           sum(q) FILTER (WHERE location IN (501, 502, 503, 504, 505, 6)) AS rq
    FROM moves GROUP BY sku
),
sp AS (
    SELECT sku, sale_price, row_number() OVER (PARTITION BY sku ORDER BY valid_from DESC, created_at DESC, term_id DESC) AS rn
    FROM purchase_terms WHERE sale_price > 0
),
sales AS (
    SELECT sku, out_location,
           round(sum(CASE WHEN direction = 1 AND return_flag = 0 AND kind = 1 AND doc_type IN (1, 4) THEN amount
                          ELSE -amount END), 2) AS s
    FROM ledger
    WHERE out_location BETWEEN 101 AND 105 AND day BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
      AND ((direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4))
           OR (direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13)))
    GROUP BY sku, out_location
),
ps AS (SELECT sku, sum(s) AS s FROM sales GROUP BY sku),
base AS (
    SELECT CASE WHEN d.code = '100' THEN 'GIDA'
                WHEN d.code = '200' AND p.main_group = '200.30' THEN 'MANAV'
                WHEN d.code = '200' THEN 'TAZE GIDA'
                WHEN d.code = '300' THEN 'GIDA DIŞI'
                WHEN d.code = '400' THEN 'NON FOOD'
                ELSE 'DİĞER REYONLAR' END AS category,
           coalesce(b.sq, 0) AS sq, coalesce(b.dq, 0) AS dq, coalesce(b.rq, 0) AS rq,
           coalesce(sp.sale_price, 0) AS price, coalesce(ps.s, 0) AS s
    FROM products p
    LEFT JOIN departments d ON d.code = p.department
    LEFT JOIN bal b ON b.sku = p.sku
    LEFT JOIN sp ON sp.sku = p.sku AND sp.rn = 1
    LEFT JOIN ps ON ps.sku = p.sku
),
g AS (
    SELECT category, sum(sq) AS sq, sum(dq) AS dq, sum(rq) AS rq, sum(sq * price) AS sv, sum(dq * price) AS dv,
           sum(rq * price) AS rv, sum(s) AS s
    FROM base GROUP BY category
    UNION ALL
    SELECT 'GENEL TOPLAM', sum(sq), sum(dq), sum(rq), sum(sq * price), sum(dq * price), sum(rq * price), sum(s) FROM base
)
SELECT category, CAST(round(sq, 2) AS DECIMAL(18,2)) AS store_qty, CAST(round(dq, 2) AS DECIMAL(18,2)) AS depot_qty,
       CAST(round(rq, 2) AS DECIMAL(18,2)) AS return_qty, CAST(round(sv, 2) AS DECIMAL(18,2)) AS store_value,
       CAST(round(dv, 2) AS DECIMAL(18,2)) AS depot_value, CAST(round(rv, 2) AS DECIMAL(18,2)) AS return_value,
       CAST(round(s, 2) AS DECIMAL(18,2)) AS sales_30d, CAST(round(s / 30, 2) AS DECIMAL(18,2)) AS daily_sales,
       CAST(CASE WHEN s <= 0 THEN 0 ELSE round(sv * 30 / s, 2) END AS DECIMAL(18,2)) AS store_cover,
       CAST(CASE WHEN s <= 0 THEN 0 ELSE round(dv * 30 / s, 2) END AS DECIMAL(18,2)) AS depot_cover,
       CAST(CASE WHEN s <= 0 THEN 0 ELSE round((sv + dv) * 30 / s, 2) END AS DECIMAL(18,2)) AS total_cover
FROM g WHERE category <> 'DİĞER REYONLAR'
