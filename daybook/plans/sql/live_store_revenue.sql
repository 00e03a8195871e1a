-- Revenue and customers per (day, store) over valid receipts, each receipt counted once.
WITH r AS (
    SELECT DISTINCT receipt_id, store,
           CAST(coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) AS DATE) AS day,
           trim(status) AS status, upper(trim(doc_type)) AS doc_type, receipt_no, gross, vat
    FROM pos_receipts
)
SELECT day, CAST(store AS INT) AS store,
       CAST(sum(CASE WHEN coalesce(doc_type <> '2', true) THEN gross - vat END) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) FILTER (WHERE receipt_no IS NOT NULL AND doc_type IN ('EA', 'EF', '2')) AS BIGINT) AS customers
FROM r
WHERE day IS NOT NULL AND status = '0'
GROUP BY day, store
