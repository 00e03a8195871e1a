-- Yesterday's till revenue, target, attainment, customers and basket per store (as_of 2026-06-30).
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
