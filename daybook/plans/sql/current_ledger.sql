-- Newest valid version of every ledger line.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
)
SELECT line_id, day, sku, direction, kind, return_flag, doc_type, quantity, amount, discount,
       in_location, out_location, doc_series, doc_number, account, order_uid, updated_at
FROM ranked
WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
