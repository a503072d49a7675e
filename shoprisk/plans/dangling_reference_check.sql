-- standalone
SELECT 'shop_orders.user_id->users' AS check_name,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders.session_id->sessions' AS check_name,
       CAST(count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL)) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS n_null FROM shop_orders
UNION ALL
SELECT 'sessions.user_id->users' AS check_name,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null FROM sessions
UNION ALL
SELECT 'order_items.order_id->shop_orders' AS check_name,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null FROM order_items
UNION ALL
SELECT 'order_items.product_id->products' AS check_name,
       CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_null FROM order_items
UNION ALL
SELECT 'payments.order_id->shop_orders' AS check_name,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'shipments.order_id->shop_orders' AS check_name,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null FROM shipments
UNION ALL
SELECT 'refunds.order_id->shop_orders' AS check_name,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null FROM refunds
