-- The metric history of profile 'genel' for every reported day 2025-01-01 .. 2026-06-29, from the
-- summary specs: revenue and target totals and attainment, stock value and total cover from
-- their total rows, and delivered / ordered from the fulfilment total.
WITH sv AS (
    WITH r AS (
        SELECT DISTINCT receipt_id, store,
               CAST(coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) AS DATE) AS day,
               trim(status) AS status, upper(trim(doc_type)) AS doc_type, receipt_no, gross, vat
        FROM pos_receipts
    ),
    days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS day),
    spine AS (SELECT day, unnest([101, 102, 103, 104, 105]) AS store FROM days),
    till AS (
        SELECT day, store,
               sum(CASE WHEN coalesce(doc_type <> '2', true) THEN gross - vat END) AS revenue,
               count(*) FILTER (WHERE receipt_no IS NOT NULL AND doc_type IN ('EA', 'EF', '2')) AS customers
        FROM r WHERE status = '0' GROUP BY day, store
    ),
    tg AS (SELECT day, store, sum(amount) AS amt FROM sales_targets GROUP BY day, store),
    j AS (
        SELECT s.day, s.store, coalesce(till.revenue, 0) AS revenue, CAST(coalesce(round(tg.amt, 0), 0) AS BIGINT) AS target,
               coalesce(till.customers, 0) AS customers
        FROM spine s LEFT JOIN till ON till.store = s.store AND till.day = s.day
        LEFT JOIN tg ON tg.store = s.store AND tg.day = s.day
    )
    SELECT day, CAST(store AS INT) AS store, CAST(revenue AS DECIMAL(18,2)) AS revenue, target,
           CAST(CASE WHEN target = 0 THEN 0 ELSE sign(rc) * sign(target) * ((2 * abs(rc) * 100 + abs(target)) // (2 * abs(target))) * 0.01 END
                AS DECIMAL(18,2)) AS attainment_pct,
           CAST(customers AS BIGINT) AS customers,
           CAST(CASE WHEN customers = 0 THEN 0 ELSE sign(rc) * ((2 * abs(rc) + customers) // (2 * customers)) * 0.01 END
                AS DECIMAL(18,2)) AS avg_basket
    FROM (SELECT *, CAST(round(revenue * 100) AS HUGEINT) AS rc FROM j) j
),
iv AS (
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
),
dc AS (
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
),
fo AS (
    WITH lines AS (
        SELECT o.day, l.name AS store, o.ordered, o.delivered,
               CASE WHEN o.closed THEN 0 ELSE greatest(o.ordered - coalesce(o.delivered, 0), 0) END AS remaining
        FROM transfer_orders o
        JOIN products p ON p.sku = o.sku
        LEFT JOIN locations l ON l.location = o.to_location
        WHERE p.name IS NOT NULL
          AND NOT starts_with(lower(p.name), 'srf.') AND NOT starts_with(lower(p.name), 'toptan gross')
    ),
    days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS day),
    w AS (SELECT d.day AS rday, l.* EXCLUDE (day) FROM days d JOIN lines l ON l.day >= d.day - 29 AND l.day <= d.day),
    g AS (
        SELECT rday, store, false AS is_total, sum(ordered) AS o, sum(delivered) AS d, sum(remaining) AS r FROM w GROUP BY rday, store
        UNION ALL
        SELECT d.day, 'GENEL TOPLAM', true, sum(ordered), sum(delivered), sum(remaining)
        FROM days d LEFT JOIN w ON w.rday = d.day GROUP BY d.day
    )
    SELECT rday AS day, store, is_total, CAST(o AS DECIMAL(18,2)) AS ordered, CAST(d AS DECIMAL(18,2)) AS delivered,
           CAST(r AS DECIMAL(18,2)) AS remaining,
           CAST(CASE WHEN coalesce(o, 0) = 0 THEN 0 ELSE round(d * 100 / o, 2) END AS DECIMAL(18,2)) AS fill_pct
    FROM g
),
svt AS (SELECT day, sum(revenue) AS revenue, sum(target) AS target FROM sv GROUP BY day),
m AS (
    SELECT day, 'sales_vs_target' AS section, 'revenue (Toplam)' AS label, round(revenue, 2) AS value FROM svt
    UNION ALL SELECT day, 'sales_vs_target', 'target (Toplam)', round(target, 2) FROM svt
    UNION ALL SELECT day, 'sales_vs_target', 'Hedef Gerçekleşme', round(revenue * 100 / target, 2)
        FROM svt WHERE target <> 0
    UNION ALL SELECT day, 'inventory_valuation', 'stock_value (Toplam)', round(stock_value, 2) FROM iv WHERE is_total
    UNION ALL SELECT day, 'days_of_cover', 'total_cover (Toplam)', round(total_cover, 2)
        FROM dc WHERE category = 'GENEL TOPLAM'
    UNION ALL SELECT day, 'order_fulfilment', 'delivered/ordered', round(delivered * 100 / ordered, 2)
        FROM fo WHERE is_total AND ordered <> 0
)
SELECT 'genel' AS profile, day, section, label, CAST(value AS DOUBLE) AS value FROM m WHERE value IS NOT NULL
