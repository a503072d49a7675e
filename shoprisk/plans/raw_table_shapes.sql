-- standalone
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS INTEGER) AS n_cols FROM users
UNION ALL
SELECT 'sessions' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(6 AS INTEGER) AS n_cols FROM sessions
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(9 AS INTEGER) AS n_cols FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS INTEGER) AS n_cols FROM order_items
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(6 AS INTEGER) AS n_cols FROM payments
UNION ALL
SELECT 'shipments' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(7 AS INTEGER) AS n_cols FROM shipments
UNION ALL
SELECT 'refunds' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(6 AS INTEGER) AS n_cols FROM refunds
UNION ALL
SELECT 'coupons' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(9 AS INTEGER) AS n_cols FROM coupons
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(4 AS INTEGER) AS n_cols FROM products
