-- One status row per report of the manifest for as_of 2026-06-30: every report succeeds,
-- with the row count of its section.
SELECT 1 AS position, 'sales_vs_target' AS report, true AS success,
    CAST((SELECT count(*) FROM (
        WITH r AS (
            SELECT DISTINCT receipt_id, store,
                   CAST(coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) AS DATE) AS day,
                   trim(status) AS status, upper(trim(doc_type)) AS doc_type, receipt_no, gross, vat
            FROM pos_receipts
        ),
        v AS (SELECT * FROM r WHERE status = '0' AND day = DATE '2026-06-29'),
        stores AS (SELECT unnest([101, 102, 103, 104, 105]) AS store),
        till AS (
            SELECT store,
                   sum(CASE WHEN coalesce(doc_type <> '2', true) THEN gross - vat END) AS revenue,
                   count(*) FILTER (WHERE receipt_no IS NOT NULL AND doc_type IN ('EA', 'EF', '2')) AS customers
            FROM v GROUP BY store
        ),
        tg AS (SELECT store, sum(amount) AS amt FROM sales_targets WHERE day = DATE '2026-06-29' GROUP BY store),
        j AS (
            SELECT s.store, coalesce(till.revenue, 0) AS revenue, CAST(coalesce(round(tg.amt, 0), 0) AS BIGINT) AS target,
                   coalesce(till.customers, 0) AS customers
            FROM stores s LEFT JOIN till ON till.store = s.store LEFT JOIN tg ON tg.store = s.store
        )
        SELECT DATE '2026-06-29' AS day, CAST(store AS INT) AS store, CAST(revenue AS DECIMAL(18,2)) AS revenue, target,
               CAST(CASE WHEN target = 0 THEN 0 ELSE sign(rc) * sign(target) * ((2 * abs(rc) * 100 + abs(target)) // (2 * abs(target))) * 0.01 END
                    AS DECIMAL(18,2)) AS attainment_pct,
               CAST(customers AS BIGINT) AS customers,
               CAST(CASE WHEN customers = 0 THEN 0 ELSE sign(rc) * ((2 * abs(rc) + customers) // (2 * customers)) * 0.01 END
                    AS DECIMAL(18,2)) AS avg_basket
        FROM (SELECT *, CAST(round(revenue * 100) AS HUGEINT) AS rc FROM j) j
    ) AS s1) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 2 AS position, 'inventory_valuation' AS report, true AS success,
    CAST((SELECT count(*) FROM (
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
    ) AS s2) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 3 AS position, 'days_of_cover' AS report, true AS success,
    CAST((SELECT count(*) FROM (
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
    ) AS s3) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 4 AS position, 'revenue_reconciliation' AS report, true AS success,
    CAST((SELECT count(*) FROM (
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
        ),
        ledger AS (SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)),
        r AS (
            SELECT DISTINCT receipt_id, store,
                   CAST(coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) AS DATE) AS day,
                   trim(status) AS status, upper(trim(doc_type)) AS doc_type, gross, vat
            FROM pos_receipts
        ),
        till AS (
            SELECT store, sum(CASE WHEN coalesce(doc_type <> '2', true) THEN gross - vat END) AS revenue
            FROM r WHERE status = '0' AND day = DATE '2026-06-29' GROUP BY store
        ),
        lines AS (
            SELECT l.out_location AS store,
                   CASE WHEN direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4) THEN 1
                        WHEN direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13) THEN -1 END AS sign,
                   amount - coalesce(discount, 0) AS net
            FROM ledger l JOIN products p ON p.sku = l.sku
            WHERE l.day = DATE '2026-06-29' AND NOT starts_with(l.sku, '29')
        ),
        led AS (SELECT store, sum(sign * net) AS revenue FROM lines WHERE sign IS NOT NULL GROUP BY store),
        stores AS (SELECT unnest([101, 102, 103, 104, 105]) AS store),
        j AS (
            SELECT s.store, round(coalesce(till.revenue, 0), 2) AS pos, round(coalesce(led.revenue, 0), 2) AS ledger
            FROM stores s LEFT JOIN till ON till.store = s.store LEFT JOIN led ON led.store = s.store
        )
        SELECT CAST(store AS INT) AS store, CAST(pos AS DECIMAL(18,2)) AS pos_revenue, CAST(ledger AS DECIMAL(18,2)) AS ledger_revenue,
               CAST(ledger - pos AS DECIMAL(18,2)) AS difference,
               CAST(CASE WHEN pos = 0 THEN 0 ELSE round((ledger - pos) * 100 / pos, 2) END AS DECIMAL(10,2)) AS difference_pct,
               CASE WHEN abs(ledger - pos) < 100 THEN 'UYUMLU' WHEN abs(ledger - pos) <= 5000 THEN 'KÜÇÜK FARK'
                    ELSE 'DİKKAT - FARK VAR' END AS status
        FROM j
    ) AS s4) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 5 AS position, 'order_fulfilment' AS report, true AS success,
    CAST((SELECT count(*) FROM (
        WITH lines AS (
            SELECT l.name AS store, o.ordered, o.delivered,
                   CASE WHEN o.closed THEN 0 ELSE greatest(o.ordered - coalesce(o.delivered, 0), 0) END AS remaining
            FROM transfer_orders o
            JOIN products p ON p.sku = o.sku
            LEFT JOIN locations l ON l.location = o.to_location
            WHERE o.day >= DATE '2026-05-31' AND o.day < DATE '2026-06-30' AND p.name IS NOT NULL
              AND NOT starts_with(lower(p.name), 'srf.') AND NOT starts_with(lower(p.name), 'toptan gross')
        ),
        g AS (
            SELECT store, false AS is_total, sum(ordered) AS o, sum(delivered) AS d, sum(remaining) AS r FROM lines GROUP BY store
            UNION ALL
            SELECT 'GENEL TOPLAM', true, sum(ordered), sum(delivered), sum(remaining) FROM lines
        )
        SELECT store, is_total, CAST(o AS DECIMAL(18,2)) AS ordered, CAST(d AS DECIMAL(18,2)) AS delivered,
               CAST(r AS DECIMAL(18,2)) AS remaining,
               CAST(CASE WHEN coalesce(o, 0) = 0 THEN 0 ELSE round(d * 100 / o, 2) END AS DECIMAL(18,2)) AS fill_pct
        FROM g
    ) AS s5) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 6 AS position, 'top_products_by_revenue' AS report, true AS success,
    CAST((SELECT count(*) FROM (
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
        ),
        ledger AS (SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)),
        lines AS (
            SELECT sku,
                   CASE WHEN direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4) THEN 1
                        WHEN direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13) THEN -1 END AS sign,
                   quantity, amount - discount AS net
            FROM ledger WHERE day = DATE '2026-06-29'
        ),
        per AS (
            SELECT l.sku, p.name AS product, p.unit, p.department, p.main_group, sum(sign * quantity) AS q, sum(sign * net) AS rev
            FROM lines l JOIN products p ON p.sku = l.sku
            WHERE sign IS NOT NULL AND p.name IS NOT NULL
              AND NOT starts_with(lower(p.name), lower('Tanım')) AND NOT starts_with(lower(p.name), 'srf')
              AND NOT starts_with(lower(p.name), 'iptal') AND NOT starts_with(lower(p.name), 'toptan gross')
            GROUP BY ALL
        ),
        top AS (SELECT *, row_number() OVER (ORDER BY rev DESC NULLS LAST, sku) AS rk FROM per)
        SELECT CAST(rk AS INT) AS rank, d.name AS department, m.name AS main_group, t.sku, product, unit,
               CAST(round(q, 2) AS DECIMAL(18,2)) AS quantity, CAST(round(rev, 2) AS DECIMAL(18,2)) AS revenue
        FROM top t LEFT JOIN departments d ON d.code = t.department LEFT JOIN main_groups m ON m.code = t.main_group
        WHERE rk <= 5
    ) AS s6) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 7 AS position, 'top_products_by_quantity' AS report, true AS success,
    CAST((SELECT count(*) FROM (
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
    ) AS s7) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 8 AS position, 'receipts_without_order' AS report, true AS success,
    CAST((SELECT count(*) FROM (
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
        ),
        ledger AS (SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)),
        modes AS (SELECT sku, location, max(place_code) AS mode FROM product_locations GROUP BY sku, location)
        SELECT DISTINCT d.name AS department, m.name AS main_group, s.name AS sub_group, l.day,
               coalesce(l.doc_series, '') || '-' || coalesce(CAST(l.doc_number AS VARCHAR), '') AS document_no,
               l.sku, p.name AS product, coalesce(md.mode, '') AS receiving_mode, l.quantity,
               coalesce(CASE WHEN l.in_location IN (101, 102, 103, 104, 105, 10) THEN loc.name END, '') AS location,
               coalesce(a.name, '') AS supplier
        FROM ledger l
        JOIN products p ON p.sku = l.sku
        JOIN main_groups m ON m.code = p.main_group
        LEFT JOIN departments d ON d.code = p.department
        LEFT JOIN sub_groups s ON s.code = p.sub_group
        LEFT JOIN modes md ON md.sku = l.sku AND md.location = l.in_location
        LEFT JOIN locations loc ON loc.location = l.in_location
        LEFT JOIN accounts a ON a.code = l.account
        WHERE l.day = DATE '2026-06-29' AND l.direction = 0 AND l.kind = 0 AND l.return_flag = 0 AND l.doc_type IN (3, 13)
          AND l.order_uid = '00000000-0000-0000-0000-000000000000' AND m.code <> '200.30'
    ) AS s8) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
