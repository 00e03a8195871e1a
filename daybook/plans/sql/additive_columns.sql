-- Which columns of the days-of-cover section may be summed: numeric, and no name token of a
-- date, ratio or cover figure.
SELECT * FROM (VALUES
    ('category', false), ('store_qty', true), ('depot_qty', true), ('return_qty', true),
    ('store_value', true), ('depot_value', true), ('return_value', true), ('sales_30d', true),
    ('daily_sales', false), ('store_cover', false), ('depot_cover', false), ('total_cover', false)
) AS t(column_name, additive)
