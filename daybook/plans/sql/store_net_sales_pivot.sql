-- Thirty-day net sales (amount before discount) per product, one column per store (as_of 2026-06-30).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM movements
),
ledger AS (
    SELECT * FROM ranked WHERE rn = 1 AND day IS NOT NULL AND day <= CAST(updated_at AS DATE)
),
s AS (
    SELECT sku, out_location,
           CASE WHEN direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4) THEN amount
                ELSE -amount END AS v
    FROM ledger
    WHERE ((direction = 1 AND kind = 1 AND return_flag = 0 AND doc_type IN (1, 4))
        OR (direction = 0 AND kind = 1 AND return_flag = 1 AND doc_type IN (3, 13)))
      AND day BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
      AND out_location IN (101, 102, 103, 104, 105)
)
SELECT sku,
       CAST(round(coalesce(sum(v) FILTER (WHERE out_location = 101), 0), 2) AS DECIMAL(18,2)) AS s101,
       CAST(round(coalesce(sum(v) FILTER (WHERE out_location = 102), 0), 2) AS DECIMAL(18,2)) AS s102,
       CAST(round(coalesce(sum(v) FILTER (WHERE out_location = 103), 0), 2) AS DECIMAL(18,2)) AS s103,
       CAST(round(coalesce(sum(v) FILTER (WHERE out_location = 104), 0), 2) AS DECIMAL(18,2)) AS s104,
       CAST(round(coalesce(sum(v) FILTER (WHERE out_location = 105), 0), 2) AS DECIMAL(18,2)) AS s105
FROM s GROUP BY sku
