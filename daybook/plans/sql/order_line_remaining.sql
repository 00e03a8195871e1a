-- Open quantity and over-delivery of every warehouse-to-store order line.
SELECT order_line_id,
       CAST(CASE WHEN closed THEN 0 ELSE greatest(ordered - coalesce(delivered, 0), 0) END AS DECIMAL(18,2)) AS remaining,
       coalesce(delivered > ordered, false) AS over_delivered
FROM transfer_orders
