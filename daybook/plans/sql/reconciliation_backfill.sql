-- Till against ledger revenue per store for every reporting day.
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
    SELECT day, store, sum(CASE WHEN coalesce(doc_type <> '2', true) THEN gross - vat END) AS revenue
    FROM r WHERE status = '0' GROUP BY day, store
),
lines AS (
    SELECT l.day, l.out_location AS store,
           CASE WHEN direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4) THEN 1
                WHEN direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13) THEN -1 END AS sign,
           amount - coalesce(discount, 0) AS net
    FROM ledger l JOIN products p ON p.sku = l.sku
    WHERE NOT starts_with(l.sku, '29')
),
led AS (SELECT day, store, sum(sign * net) AS revenue FROM lines WHERE sign IS NOT NULL GROUP BY day, store),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS day),
spine AS (SELECT day, unnest([101, 102, 103, 104, 105]) AS store FROM days),
j AS (
    SELECT s.day, s.store, round(coalesce(till.revenue, 0), 2) AS pos, round(coalesce(led.revenue, 0), 2) AS ledger
    FROM spine s LEFT JOIN till ON till.store = s.store AND till.day = s.day
    LEFT JOIN led ON led.store = s.store AND led.day = s.day
)
SELECT day, CAST(store AS INT) AS store, CAST(pos AS DECIMAL(18,2)) AS pos_revenue, CAST(ledger AS DECIMAL(18,2)) AS ledger_revenue,
       CAST(ledger - pos AS DECIMAL(18,2)) AS difference,
       CAST(CASE WHEN pos = 0 THEN 0 ELSE round((ledger - pos) * 100 / pos, 2) END AS DECIMAL(10,2)) AS difference_pct,
       CASE WHEN abs(ledger - pos) < 100 THEN 'UYUMLU' WHEN abs(ledger - pos) <= 5000 THEN 'KÜÇÜK FARK'
            ELSE 'DİKKAT - FARK VAR' END AS status
FROM j
