-- Thirty-day order fulfilment by receiving store with a total (as_of 2026-06-30).
WITH lines AS (
    SELECT l.name AS store, o.ordered, o.delivered,
           CASE WHEN o.closed THEN 0 ELSE greatest(o.ordered - coalesce(o.delivered, 0), 0) END AS remaining
    FROM transfer_orders o
    JOIN products p ON p.sku = o.sku
    LEFT JOIN locations l ON l.location = o.to_location
    WHERE o.day >= DATE '2026-05-31' AND o.day < DATE '2026-06-30' AND p.name IS NOT NULL
      AND NOT starts_with(lower(p.name), 'srf.') AND NOT starts_with(lower(p.name), 'toptan gross')
),
g AS (
    SELECT store, false AS is_total, sum(ordered) AS o, sum(delivered) AS d, sum(remaining) AS r FROM lines GROUP BY store
    UNION ALL
    SELECT 'GENEL TOPLAM', true, sum(ordered), sum(delivered), sum(remaining) FROM lines
)
SELECT store, is_total, CAST(o AS DECIMAL(18,2)) AS ordered, CAST(d AS DECIMAL(18,2)) AS delivered,
       CAST(r AS DECIMAL(18,2)) AS remaining,
       CAST(CASE WHEN coalesce(o, 0) = 0 THEN 0 ELSE round(d * 100 / o, 2) END AS DECIMAL(18,2)) AS fill_pct
FROM g
