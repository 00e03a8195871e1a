-- Yesterday's goods receipts without a purchase order (as_of 2026-06-30).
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
