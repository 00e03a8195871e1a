-- Receipts per (day, store), how many reached head office after their business day, and the worst delay.
WITH r AS (
    SELECT DISTINCT receipt_id, store,
           CAST(coalesce(try_strptime(trim(day), '%d.%m.%Y'), try_strptime(trim(day), '%Y-%m-%d')) AS DATE) AS day,
           created_at
    FROM pos_receipts
)
SELECT day, CAST(store AS INT) AS store, CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(*) FILTER (WHERE CAST(created_at AS DATE) > day) AS BIGINT) AS late,
       CAST(max(greatest(date_diff('day', day, CAST(created_at AS DATE)), 0)) AS INT) AS max_delay_days
FROM r WHERE day IS NOT NULL
GROUP BY day, store
