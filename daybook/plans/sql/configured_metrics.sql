-- Summary-spec metrics of the sales-against-target section for as_of 2026-06-30:
-- revenue and target totals over the stores, and attainment when the target is not 0.
WITH r AS (
    SELECT DISTINCT receipt_id, store,
           CAST(coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) AS DATE) AS day,
           trim(status) AS status, upper(trim(doc_type)) AS doc_type, gross, vat
    FROM pos_receipts
),
till AS (
    SELECT store, sum(CASE WHEN coalesce(doc_type <> '2', true) THEN gross - vat END) AS revenue
    FROM r WHERE status = '0' AND day = DATE '2026-06-29' AND store IN (101, 102, 103, 104, 105)
    GROUP BY store
),
tg AS (
    SELECT store, round(sum(amount), 0) AS target
    FROM sales_targets WHERE day = DATE '2026-06-29' AND store IN (101, 102, 103, 104, 105)
    GROUP BY store
),
t AS (
    SELECT (SELECT coalesce(sum(CAST(round(revenue, 2) AS DECIMAL(18,2))), 0) FROM till) AS revenue,
           (SELECT coalesce(sum(target), 0) FROM tg) AS target
)
SELECT 'Mağaza Ciro (Dün)' AS section, 'revenue (Toplam)' AS label, CAST(round(revenue, 2) AS DOUBLE) AS value FROM t
UNION ALL
SELECT 'Mağaza Ciro (Dün)', 'target (Toplam)', CAST(round(target, 2) AS DOUBLE) FROM t
UNION ALL
SELECT 'Mağaza Ciro (Dün)', 'Hedef Gerçekleşme', CAST(round(revenue * 100 / target, 2) AS DOUBLE) FROM t WHERE target <> 0
