, placed AS (SELECT o.*, s.device_id FROM c_orders o LEFT JOIN c_sessions s ON o.session_id = s.session_id),
device_seen AS (SELECT device_id, user_id, min(session_ts) AS ts FROM c_sessions WHERE user_id IS NOT NULL GROUP BY ALL),
pincode_seen AS (SELECT shipping_pincode, user_id, min(order_ts) AS ts FROM c_orders GROUP BY ALL),
coupon_seen AS (SELECT user_id, coupon_id, min(order_ts) AS ts FROM c_orders GROUP BY ALL),
failed AS (SELECT o.user_id, p.attempt_ts AS ts FROM c_payments p JOIN c_orders o ON p.order_id = o.order_id WHERE p.payment_status = 'failed'),
returned AS (SELECT o.user_id, r.refund_ts AS ts FROM c_refunds r JOIN c_orders o ON r.order_id = o.order_id),
device_n AS (SELECT p.order_id, count(d.ts) AS n FROM placed p LEFT JOIN device_seen d ON p.device_id = d.device_id AND d.ts <= p.order_ts GROUP BY ALL),
pincode_n AS (SELECT p.order_id, count(d.ts) AS n FROM placed p LEFT JOIN pincode_seen d ON p.shipping_pincode = d.shipping_pincode AND d.ts <= p.order_ts GROUP BY ALL),
coupon_n AS (SELECT p.order_id, count(d.ts) AS n FROM placed p LEFT JOIN coupon_seen d ON p.user_id = d.user_id AND d.ts <= p.order_ts GROUP BY ALL),
order_n AS (SELECT p.order_id, count(d.order_ts) AS n FROM placed p LEFT JOIN c_orders d ON p.user_id = d.user_id AND d.order_ts < p.order_ts GROUP BY ALL),
failed_n AS (SELECT p.order_id, count(d.ts) AS n FROM placed p LEFT JOIN failed d ON p.user_id = d.user_id AND d.ts < p.order_ts GROUP BY ALL),
returned_n AS (SELECT p.order_id, count(d.ts) AS n FROM placed p LEFT JOIN returned d ON p.user_id = d.user_id AND d.ts < p.order_ts GROUP BY ALL)
SELECT p.order_id,
       CASE WHEN p.order_ts IS NOT NULL AND p.device_id IS NOT NULL THEN device_n.n END AS device_accounts,
       CASE WHEN p.order_ts IS NOT NULL AND p.shipping_pincode IS NOT NULL THEN pincode_n.n END AS pincode_accounts,
       CASE WHEN p.order_ts IS NOT NULL THEN coupon_n.n END AS coupon_variety,
       CASE WHEN p.order_ts IS NOT NULL THEN order_n.n END AS prior_orders,
       CASE WHEN p.order_ts IS NOT NULL THEN failed_n.n END AS prior_payment_failures,
       CASE WHEN p.order_ts IS NOT NULL THEN returned_n.n END AS prior_refunds
FROM placed p JOIN device_n USING (order_id) JOIN pincode_n USING (order_id) JOIN coupon_n USING (order_id)
JOIN order_n USING (order_id) JOIN failed_n USING (order_id) JOIN returned_n USING (order_id)
