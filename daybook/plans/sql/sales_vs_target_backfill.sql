-- Sales against target for every reporting day 2025-01-01 .. 2026-06-29, evaluated day by day.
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
