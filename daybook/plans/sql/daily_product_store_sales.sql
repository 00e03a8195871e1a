-- Net quantity and revenue per day, outbound location and product over the whole ledger.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (
    SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
)
SELECT day, CAST(out_location AS INT) AS store, sku,
       CAST(sum(CASE WHEN (direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4)) THEN quantity ELSE -quantity END) AS DECIMAL(18,2)) AS quantity,
       CAST(sum(CASE WHEN (direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4)) THEN 1 ELSE -1 END * (amount - coalesce(discount, 0))) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM ledger WHERE (direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4)) OR (direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13))
GROUP BY day, out_location, sku
