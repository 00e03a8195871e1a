-- Open store orders beside the stock that the ordering warehouse holds.
SELECT order_line_id, product_name(sku) AS product, location_name(to_location) AS store,
       remaining_quantity(ordered, delivered, closed) AS remaining,
       stock_held(sku, from_location, :as_of) AS depot_stock
FROM transfer_orders
WHERE day < :as_of AND remaining_quantity(ordered, delivered, closed) > 0
