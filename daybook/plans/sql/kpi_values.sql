-- Single cells of the sales-against-target section (stores in ascending order, rows numbered from 0).
WITH r AS (
    SELECT DISTINCT receipt_id, store,
           CAST(coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) AS DATE) AS day,
           trim(status) AS status, upper(trim(doc_type)) AS doc_type, receipt_no, gross, vat
    FROM pos_receipts
),
stores AS (SELECT unnest([101, 102, 103, 104, 105]) AS store),
till AS (
    SELECT store,
           sum(CASE WHEN coalesce(doc_type <> '2', true) THEN gross - vat END) AS revenue,
           count(*) FILTER (WHERE receipt_no IS NOT NULL AND doc_type IN ('EA', 'EF', '2')) AS customers
    FROM r WHERE status = '0' AND day = DATE '2026-06-29' GROUP BY store
),
s AS (
    SELECT row_number() OVER (ORDER BY stores.store) - 1 AS pos,
           CAST(coalesce(till.revenue, 0) AS DECIMAL(18,2)) AS revenue, coalesce(till.customers, 0) AS customers,
           CASE WHEN coalesce(till.customers, 0) = 0 THEN 0
                ELSE round(CAST(coalesce(till.revenue, 0) AS DECIMAL(18,2)) / till.customers, 2) END AS avg_basket
    FROM stores LEFT JOIN till USING (store)
)
SELECT 'Toplam Ciro' AS label, CAST(revenue AS DOUBLE) AS value FROM s WHERE pos = 0
UNION ALL SELECT 'Müşteri', CAST(customers AS DOUBLE) FROM s WHERE pos = 0
UNION ALL SELECT 'Sepet', CAST(avg_basket AS DOUBLE) FROM s WHERE pos = 4
UNION ALL SELECT 'Yok', CAST(revenue AS DOUBLE) FROM s WHERE pos = 9
