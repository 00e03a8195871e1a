-- Cancelled till receipts of the thirty days before :as_of, per store and day:
-- how many receipts were cancelled and the gross amount they carried.
WITH r AS (
    SELECT DISTINCT receipt_id, store,
           coalesce(try_to_date(trim(day), 'dd.MM.yyyy'), try_to_date(trim(day), 'yyyy-MM-dd')) AS day,
           trim(status) AS status, gross
    FROM pos_receipts
)
SELECT day, store, count(*) AS cancelled_receipts, CAST(coalesce(sum(gross), 0) AS DECIMAL(18,2)) AS cancelled_gross
FROM r
WHERE status = '1' AND day >= date_sub(:as_of, 30) AND day < :as_of
GROUP BY day, store
ORDER BY day, store
