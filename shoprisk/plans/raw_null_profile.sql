-- standalone
SELECT 'users' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM users
UNION ALL
SELECT 'users' AS table_name, 'user_created_ts' AS column_name, CAST(count(*) FILTER (WHERE user_created_ts IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_pincode' AS column_name, CAST(count(*) FILTER (WHERE home_pincode IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM users
UNION ALL
SELECT 'users' AS table_name, 'device_id' AS column_name, CAST(count(*) FILTER (WHERE device_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM users
UNION ALL
SELECT 'users' AS table_name, 'signup_channel' AS column_name, CAST(count(*) FILTER (WHERE signup_channel IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM users
UNION ALL
SELECT 'sessions' AS table_name, 'session_id' AS column_name, CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'device_id' AS column_name, CAST(count(*) FILTER (WHERE device_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_ts' AS column_name, CAST(count(*) FILTER (WHERE session_ts IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'device' AS column_name, CAST(count(*) FILTER (WHERE device IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM sessions
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'session_id' AS column_name, CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_ts' AS column_name, CAST(count(*) FILTER (WHERE order_ts IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'coupon_id' AS column_name, CAST(count(*) FILTER (WHERE coupon_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'gross_amount' AS column_name, CAST(count(*) FILTER (WHERE gross_amount IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'discount_amount' AS column_name, CAST(count(*) FILTER (WHERE discount_amount IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'net_amount' AS column_name, CAST(count(*) FILTER (WHERE net_amount IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'shipping_pincode' AS column_name, CAST(count(*) FILTER (WHERE shipping_pincode IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM order_items
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'attempt_ts' AS column_name, CAST(count(*) FILTER (WHERE attempt_ts IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_status' AS column_name, CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM payments
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, CAST(count(*) FILTER (WHERE shipment_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_status' AS column_name, CAST(count(*) FILTER (WHERE shipment_status IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'carrier' AS column_name, CAST(count(*) FILTER (WHERE carrier IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipping_city' AS column_name, CAST(count(*) FILTER (WHERE shipping_city IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipping_pincode' AS column_name, CAST(count(*) FILTER (WHERE shipping_pincode IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_ts' AS column_name, CAST(count(*) FILTER (WHERE shipment_ts IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM shipments
UNION ALL
SELECT 'refunds' AS table_name, 'refund_id' AS column_name, CAST(count(*) FILTER (WHERE refund_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'refund_ts' AS column_name, CAST(count(*) FILTER (WHERE refund_ts IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'refund_status' AS column_name, CAST(count(*) FILTER (WHERE refund_status IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'refund_reason' AS column_name, CAST(count(*) FILTER (WHERE refund_reason IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'refund_amount' AS column_name, CAST(count(*) FILTER (WHERE refund_amount IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM refunds
UNION ALL
SELECT 'coupons' AS table_name, 'coupon_id' AS column_name, CAST(count(*) FILTER (WHERE coupon_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'coupon_type' AS column_name, CAST(count(*) FILTER (WHERE coupon_type IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'discount_value' AS column_name, CAST(count(*) FILTER (WHERE discount_value IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'max_discount' AS column_name, CAST(count(*) FILTER (WHERE max_discount IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'min_cart_value' AS column_name, CAST(count(*) FILTER (WHERE min_cart_value IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'new_user_only' AS column_name, CAST(count(*) FILTER (WHERE new_user_only IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'allowed_category' AS column_name, CAST(count(*) FILTER (WHERE allowed_category IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'start_date' AS column_name, CAST(count(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'end_date' AS column_name, CAST(count(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM coupons
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'list_price' AS column_name, CAST(count(*) FILTER (WHERE list_price IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM products
