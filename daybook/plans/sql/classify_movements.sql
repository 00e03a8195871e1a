-- Every current ledger line with its movement class, sign and net amount.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (
    SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
)
SELECT line_id, day, sku,
       CASE WHEN (direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4)) THEN 'sale' WHEN (direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13)) THEN 'return'
            WHEN direction = 0 AND kind = 0 AND return_flag = 0 AND doc_type IN (3, 13) THEN 'receipt'
            ELSE 'other' END AS movement_class,
       CAST(CASE WHEN (direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4)) THEN 1 WHEN (direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13)) THEN -1
            WHEN direction = 0 AND kind = 0 AND return_flag = 0 AND doc_type IN (3, 13) THEN 1
            ELSE 0 END AS INT) AS sign,
       quantity, CAST(amount - coalesce(discount, 0) AS DECIMAL(18,2)) AS net_amount
FROM ledger
