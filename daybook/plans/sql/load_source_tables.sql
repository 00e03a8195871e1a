-- Row count of every source table.
SELECT 'movements' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM movements
UNION ALL
SELECT 'pos_receipts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM pos_receipts
UNION ALL
SELECT 'sales_targets' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_targets
UNION ALL
SELECT 'purchase_terms' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM purchase_terms
UNION ALL
SELECT 'transfer_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM transfer_orders
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM departments
UNION ALL
SELECT 'main_groups' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM main_groups
UNION ALL
SELECT 'sub_groups' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sub_groups
UNION ALL
SELECT 'product_locations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM product_locations
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM accounts
UNION ALL
SELECT 'locations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM locations
