SELECT order_id, user_id, session_id, order_ts, coupon_id, gross_amount, discount_amount, net_amount, shipping_pincode
FROM c_orders
