-- Typed till receipts: readable day, trimmed status, upper-cased type, each receipt once.
SELECT DISTINCT receipt_id, store,
       CAST(coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) AS DATE) AS day,
       trim(status) AS status, upper(trim(doc_type)) AS doc_type, receipt_no, gross, vat, created_at
FROM pos_receipts
WHERE coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) IS NOT NULL
