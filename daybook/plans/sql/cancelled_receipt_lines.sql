WITH receipts AS (
  SELECT DISTINCT receipt_id, store,
    coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d'))::DATE AS day
  FROM pos_receipts WHERE trim(status) = '0'
), lines AS (
  SELECT r.day, r.store, l.receipt_id, trim(l.status) = '1' AS cancelled, l.amount
  FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN receipts r USING (receipt_id)
), sums AS (
  SELECT day, store, count(*) AS n, count(*) FILTER (cancelled) AS cancelled_lines,
    count(DISTINCT receipt_id) FILTER (cancelled) AS receipts, sum(amount) FILTER (cancelled) AS cancelled_amount
  FROM lines GROUP BY ALL
)
SELECT d::DATE AS day, s::INT AS store, coalesce(cancelled_lines, 0) AS cancelled_lines, coalesce(receipts, 0) AS receipts,
  coalesce(cancelled_amount, 0)::DECIMAL(18,2) AS cancelled_amount,
  coalesce(round(cancelled_lines * 100.0 / n, 2), 0)::DECIMAL(18,2) AS line_pct
FROM range(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) days(d)
CROSS JOIN range(101, 106) stores(s)
LEFT JOIN sums ON sums.day = d::DATE AND sums.store = s
