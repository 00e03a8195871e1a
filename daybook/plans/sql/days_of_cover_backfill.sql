-- Days of cover by category for every reporting day, stock and the sales window evaluated per day.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)),
moves AS (
    SELECT sku, day,
           sum(q) FILTER (WHERE location BETWEEN 101 AND 105) AS sq,
           sum(q) FILTER (WHERE location = 5) AS dq
    FROM (
        SELECT sku, day, in_location AS location, quantity AS q FROM ledger WHERE direction IN (0, 2)
        UNION ALL
        SELECT sku, day, out_location, -quantity FROM ledger WHERE direction IN (1, 2)
    ) GROUP BY sku, day
),
sales AS (
    SELECT sku, day,
           sum(CASE WHEN direction = 1 THEN amount ELSE -amount END) AS s
    FROM ledger
    WHERE out_location BETWEEN 101 AND 105
      AND ((direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4))
           OR (direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13)))
    GROUP BY sku, day
),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS day),
sp AS (
    SELECT sku, sale_price, row_number() OVER (PARTITION BY sku ORDER BY valid_from DESC, created_at DESC, term_id DESC) AS rn
    FROM purchase_terms WHERE sale_price > 0
),
cat AS (
    SELECT p.sku, coalesce(sp.sale_price, 0) AS price,
           CASE WHEN d.code = '100' THEN 'GIDA'
                WHEN d.code = '200' AND p.main_group = '200.30' THEN 'MANAV'
                WHEN d.code = '200' THEN 'TAZE GIDA'
                WHEN d.code = '300' THEN 'GIDA DIŞI'
                WHEN d.code = '400' THEN 'NON FOOD'
                ELSE 'DİĞER REYONLAR' END AS category
    FROM products p LEFT JOIN departments d ON d.code = p.department LEFT JOIN sp ON sp.sku = p.sku AND sp.rn = 1
),
st AS (
    SELECT d.day, c.category, sum(coalesce(m.sq, 0) * c.price) AS sv, sum(coalesce(m.dq, 0) * c.price) AS dv
    FROM days d JOIN moves m ON m.day <= d.day + 1 JOIN cat c ON c.sku = m.sku GROUP BY d.day, c.category
),
sl AS (
    SELECT d.day, c.category, sum(s.s) AS s
    FROM days d JOIN sales s ON s.day BETWEEN d.day - 29 AND d.day + 1 JOIN cat c ON c.sku = s.sku
    GROUP BY d.day, c.category
),
cats AS (SELECT DISTINCT category FROM cat),
g0 AS (
    SELECT d.day, k.category, coalesce(st.sv, 0) AS sv, coalesce(st.dv, 0) AS dv, coalesce(sl.s, 0) AS s
    FROM days d CROSS JOIN cats k
    LEFT JOIN st ON st.day = d.day AND st.category = k.category
    LEFT JOIN sl ON sl.day = d.day AND sl.category = k.category
),
g AS (
    SELECT * FROM g0 WHERE category <> 'DİĞER REYONLAR'
    UNION ALL
    SELECT day, 'GENEL TOPLAM', sum(sv), sum(dv), sum(s) FROM g0 GROUP BY day
)
SELECT day, category, CAST(round(sv, 2) AS DECIMAL(18,2)) AS store_value, CAST(round(dv, 2) AS DECIMAL(18,2)) AS depot_value,
       CAST(round(s, 2) AS DECIMAL(18,2)) AS sales_30d,
       CAST(CASE WHEN s <= 0 THEN 0 ELSE round((sv + dv) * 30 / s, 2) END AS DECIMAL(18,2)) AS total_cover
FROM g
