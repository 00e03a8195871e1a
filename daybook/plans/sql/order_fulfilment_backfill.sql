-- Thirty-day fulfilment by store for every reporting day, the window evaluated per day.
WITH lines AS (
    SELECT o.day, l.name AS store, o.ordered, o.delivered,
           CASE WHEN o.closed THEN 0 ELSE greatest(o.ordered - coalesce(o.delivered, 0), 0) END AS remaining
    FROM transfer_orders o
    JOIN products p ON p.sku = o.sku
    LEFT JOIN locations l ON l.location = o.to_location
    WHERE p.name IS NOT NULL
      AND NOT starts_with(lower(p.name), 'srf.') AND NOT starts_with(lower(p.name), 'toptan gross')
),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS day),
w AS (SELECT d.day AS rday, l.* EXCLUDE (day) FROM days d JOIN lines l ON l.day >= d.day - 29 AND l.day <= d.day),
g AS (
    SELECT rday, store, false AS is_total, sum(ordered) AS o, sum(delivered) AS d, sum(remaining) AS r FROM w GROUP BY rday, store
    UNION ALL
    SELECT d.day, 'GENEL TOPLAM', true, sum(ordered), sum(delivered), sum(remaining)
    FROM days d LEFT JOIN w ON w.rday = d.day GROUP BY d.day
)
SELECT rday AS day, store, is_total, CAST(o AS DECIMAL(18,2)) AS ordered, CAST(d AS DECIMAL(18,2)) AS delivered,
       CAST(r AS DECIMAL(18,2)) AS remaining,
       CAST(CASE WHEN coalesce(o, 0) = 0 THEN 0 ELSE round(d * 100 / o, 2) END AS DECIMAL(18,2)) AS fill_pct
FROM g
