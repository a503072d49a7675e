-- Order facts written independently in plain SQL (DuckDB dialect), over the nine raw
-- tables as views under their own names.  It restates every cleaning rule, rollup,
-- signal and both risk models, and is used to check the Spark build row by row.
-- Queries append their final SELECT (or more CTEs, starting with a comma).
WITH
raw_orders AS (SELECT *, row_number() OVER () AS file_pos FROM shop_orders),
c_orders AS (
    SELECT order_id, user_id, session_id, order_ts,
           coalesce(coupon_id, 'NO_COUPON') AS coupon_id,
           gross_amount,
           CAST(coalesce(discount_amount, 0) AS DECIMAL(18, 2)) AS discount_amount,
           CAST(gross_amount - coalesce(discount_amount, 0) AS DECIMAL(18, 2)) AS net_amount,
           shipping_pincode
    FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_pos) = 1
),
raw_users AS (SELECT *, row_number() OVER () AS file_pos FROM users),
c_users AS (
    SELECT user_id, user_created_ts, home_pincode, device_id, signup_channel
    FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_pos) = 1
),
raw_sessions AS (SELECT *, row_number() OVER () AS file_pos FROM sessions),
c_sessions AS (
    SELECT session_id, user_id, device_id, session_ts, device, channel
    FROM raw_sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY file_pos) = 1
),
raw_coupons AS (SELECT *, row_number() OVER () AS file_pos FROM coupons),
c_coupons AS (
    SELECT coupon_id, coupon_type, discount_value, max_discount, min_cart_value, new_user_only,
           allowed_category, start_date, end_date
    FROM raw_coupons
    QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY file_pos) = 1
),
raw_products AS (SELECT *, row_number() OVER () AS file_pos FROM products),
c_products AS (
    SELECT product_id, product_name, category, list_price
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_pos) = 1
),
c_items AS (SELECT DISTINCT order_id, line_no, product_id, quantity, unit_price FROM order_items),
c_payments AS (
    SELECT payment_id, order_id, attempt_ts,
           coalesce(lower(payment_method), 'unknown') AS payment_method,
           lower(payment_status) AS payment_status, amount
    FROM (SELECT DISTINCT * FROM payments)
),
c_shipments AS (
    SELECT shipment_id, order_id, lower(shipment_status) AS shipment_status, carrier,
           lower(shipping_city) AS shipping_city, shipping_pincode,
           CASE WHEN regexp_full_match(shipment_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_cast(replace(shipment_ts, 'T', ' ') AS TIMESTAMP) END AS shipment_ts
    FROM (SELECT DISTINCT * FROM shipments)
),
c_refunds AS (
    SELECT refund_id, order_id, refund_ts, lower(refund_status) AS refund_status, refund_reason, refund_amount
    FROM (SELECT DISTINCT * FROM refunds)
),
item_lines AS (
    SELECT i.order_id, i.quantity, p.category
    FROM c_items i LEFT JOIN c_products p ON i.product_id = p.product_id
),
item_top AS (
    SELECT order_id, category AS top_category
    FROM (SELECT order_id, category, count(*) AS n FROM item_lines WHERE category IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC, category) = 1
),
item_rollup AS (
    SELECT l.order_id, CAST(count(*) AS BIGINT) AS item_count, CAST(sum(l.quantity) AS BIGINT) AS total_qty,
           any_value(t.top_category) AS top_category
    FROM item_lines l LEFT JOIN item_top t ON l.order_id = t.order_id
    GROUP BY l.order_id
),
pay_last AS (
    SELECT order_id, payment_method
    FROM c_payments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY attempt_ts DESC, payment_id DESC) = 1
),
payment_rollup AS (
    SELECT p.order_id,
           CAST(count(*) FILTER (WHERE p.payment_status = 'failed') AS BIGINT) AS payment_fail_count_before_success,
           any_value(l.payment_method) AS payment_method
    FROM c_payments p JOIN pay_last l ON p.order_id = l.order_id
    GROUP BY p.order_id
),
device_reuse AS (
    SELECT device_id, CAST(count(DISTINCT user_id) AS BIGINT) AS device_reuse_count
    FROM c_sessions WHERE device_id IS NOT NULL GROUP BY device_id
),
pincode_reuse AS (
    SELECT shipping_pincode, CAST(count(DISTINCT user_id) AS BIGINT) AS pincode_reuse_count
    FROM c_orders WHERE shipping_pincode IS NOT NULL GROUP BY shipping_pincode
),
coupon_variety AS (
    SELECT user_id, CAST(count(DISTINCT coupon_id) AS BIGINT) AS coupon_variety FROM c_orders GROUP BY user_id
),
refund_totals AS (
    SELECT order_id, CAST(count(*) AS BIGINT) AS refund_count, CAST(sum(refund_amount) AS DECIMAL(28, 2)) AS refund_amount
    FROM c_refunds GROUP BY order_id
),
ship_totals AS (
    SELECT order_id, CAST(count(*) AS BIGINT) AS shipment_count,
           max(CASE WHEN shipment_status = 'rto' THEN 1 ELSE 0 END) AS rto_flag
    FROM c_shipments GROUP BY order_id
),
joined AS (
    SELECT o.*,
           u.user_created_ts, u.home_pincode, u.signup_channel,
           s.device_id, s.device AS session_device, s.channel AS session_channel,
           d.device_reuse_count, pr.pincode_reuse_count, cv.coupon_variety,
           ir.item_count, ir.total_qty, ir.top_category,
           pay.payment_fail_count_before_success, pay.payment_method,
           CAST(coalesce(rt.refund_count, 0) AS BIGINT) AS refund_count,
           CAST(coalesce(rt.refund_amount, 0) AS DECIMAL(28, 2)) AS refund_amount,
           CASE WHEN coalesce(rt.refund_count, 0) > 0 THEN 1 ELSE 0 END AS refund_flag,
           CAST(coalesce(st.shipment_count, 0) AS BIGINT) AS shipment_count,
           CAST(coalesce(st.rto_flag, 0) AS INTEGER) AS rto_flag,
           cp.coupon_type, cp.discount_value, cp.max_discount, cp.min_cart_value, cp.new_user_only,
           cp.allowed_category, cp.start_date, cp.end_date
    FROM c_orders o
    LEFT JOIN c_users u ON o.user_id = u.user_id
    LEFT JOIN c_sessions s ON o.session_id = s.session_id
    LEFT JOIN device_reuse d ON s.device_id = d.device_id
    LEFT JOIN pincode_reuse pr ON o.shipping_pincode = pr.shipping_pincode
    LEFT JOIN coupon_variety cv ON o.user_id = cv.user_id
    LEFT JOIN item_rollup ir ON o.order_id = ir.order_id
    LEFT JOIN payment_rollup pay ON o.order_id = pay.order_id
    LEFT JOIN refund_totals rt ON o.order_id = rt.order_id
    LEFT JOIN ship_totals st ON o.order_id = st.order_id
    LEFT JOIN c_coupons cp ON o.coupon_id = cp.coupon_id
),
cat_stats AS (
    SELECT top_category, avg(CAST(net_amount AS DOUBLE)) AS mu, stddev_samp(CAST(net_amount AS DOUBLE)) AS sd
    FROM joined WHERE top_category IS NOT NULL GROUP BY top_category
),
qty_cut AS (SELECT quantile_cont(CAST(total_qty AS DOUBLE), 0.95) AS qty_p95 FROM item_rollup),
measured AS (
    SELECT j.*,
           CASE WHEN cs.sd > 0 THEN (CAST(j.net_amount AS DOUBLE) - cs.mu) / cs.sd ELSE 0.0 END
               AS order_value_zscore_by_category,
           CASE WHEN j.gross_amount <> 0 THEN CAST(j.discount_amount AS DOUBLE) / CAST(j.gross_amount AS DOUBLE)
                ELSE 0.0 END AS coupon_discount_pct,
           CAST(floor(date_diff('microsecond', j.user_created_ts, j.order_ts) / 86400000000.0) AS BIGINT)
               AS account_age_days,
           hour(j.order_ts) AS order_hour,
           CAST(date_trunc('week', j.order_ts) AS DATE) AS week_start,
           CASE WHEN j.shipping_pincode LIKE '400%' OR j.shipping_pincode LIKE '110%'
                  OR j.shipping_pincode LIKE '560%' OR j.shipping_pincode LIKE '600%'
                THEN 'Tier 1' ELSE 'Tier 2/3' END AS shipping_city_tier
    FROM joined j LEFT JOIN cat_stats cs ON j.top_category = cs.top_category
),
flags AS (
    SELECT m.*,
           CASE WHEN discount_amount > 0 AND discount_amount * 100 >= gross_amount * 30 THEN 1 ELSE 0 END
               AS high_discount_flag,
           CASE WHEN account_age_days <= 7 THEN 1 ELSE 0 END AS new_user_flag,
           CASE WHEN payment_method = 'cod' THEN 1 ELSE 0 END AS cod_flag,
           CASE WHEN order_hour >= 23 OR order_hour <= 5 THEN 1 ELSE 0 END AS late_night_order_flag,
           CASE WHEN total_qty > (SELECT qty_p95 FROM qty_cut) THEN 1 ELSE 0 END AS qty_outlier_flag,
           CASE WHEN coupon_variety > 3 THEN 1 ELSE 0 END AS multi_coupon_user_flag,
           CASE WHEN payment_fail_count_before_success > 2 THEN 1 ELSE 0 END AS payment_failure_flag,
           CASE WHEN device_reuse_count > 3 THEN 1 ELSE 0 END AS device_reuse_flag,
           CASE WHEN abs(order_value_zscore_by_category) > 2 THEN 1 ELSE 0 END AS value_anomaly_flag,
           CASE WHEN pincode_reuse_count > 5 THEN 1 ELSE 0 END AS pincode_reuse_flag
    FROM measured m
),
scored AS (
    SELECT f.*,
           CAST(15 * high_discount_flag + 10 * new_user_flag + 10 * cod_flag + 5 * late_night_order_flag
                + 10 * qty_outlier_flag + 10 * multi_coupon_user_flag + 20 * payment_failure_flag
                + 15 * device_reuse_flag + 15 * value_anomaly_flag AS INTEGER) AS risk_score_v1,
           CAST(15 * high_discount_flag + 10 * new_user_flag + 10 * cod_flag + 5 * late_night_order_flag
                + 5 * qty_outlier_flag + 5 * multi_coupon_user_flag + 20 * payment_failure_flag
                + 15 * device_reuse_flag + 15 * value_anomaly_flag + 5 * pincode_reuse_flag AS INTEGER) AS risk_score
    FROM flags f
),
score_cuts AS (
    SELECT quantile_cont(CAST(risk_score AS DOUBLE), 0.7) AS score_p70,
           quantile_cont(CAST(risk_score AS DOUBLE), 0.9) AS score_p90,
           count(*) AS n_orders
    FROM scored
),
ranked AS (
    SELECT s.*,
           row_number() OVER (ORDER BY risk_score_v1, order_ts NULLS LAST, order_id) AS risk_rank
    FROM scored s
),
fact AS (
    SELECT r.*,
           CASE WHEN risk_rank * 10 >= (SELECT n_orders FROM score_cuts) * 8 THEN 'High'
                WHEN risk_rank * 10 >= (SELECT n_orders FROM score_cuts) * 5 THEN 'Medium' ELSE 'Low' END
               AS risk_band_v1,
           CASE WHEN risk_score >= (SELECT score_p90 FROM score_cuts) THEN 'High'
                WHEN risk_score >= (SELECT score_p70 FROM score_cuts) THEN 'Medium' ELSE 'Low' END AS risk_band,
           array_to_string(list_slice(list_filter([
               CASE WHEN high_discount_flag = 1 THEN 'High discount usage' END,
               CASE WHEN new_user_flag = 1 THEN 'New user account' END,
               CASE WHEN cod_flag = 1 THEN 'Cash on delivery order' END,
               CASE WHEN late_night_order_flag = 1 THEN 'Late night order' END,
               CASE WHEN qty_outlier_flag = 1 THEN 'Unusual quantity' END,
               CASE WHEN multi_coupon_user_flag = 1 THEN 'Multiple coupon usage' END,
               CASE WHEN payment_failure_flag = 1 THEN 'Multiple payment failures' END,
               CASE WHEN device_reuse_flag = 1 THEN 'Device reused across users' END,
               CASE WHEN value_anomaly_flag = 1 THEN 'Order value anomaly' END
           ], lambda x: x IS NOT NULL), 1, 3), ', ') AS top_3_risk_reasons,
           array_to_string(list_slice(list_filter([
               CASE WHEN payment_failure_flag = 1 THEN 'Multiple payment failures' END,
               CASE WHEN device_reuse_flag = 1 THEN 'Device reuse' END,
               CASE WHEN high_discount_flag = 1 THEN 'High discount' END,
               CASE WHEN value_anomaly_flag = 1 THEN 'Order value anomaly' END,
               CASE WHEN new_user_flag = 1 THEN 'New user' END,
               CASE WHEN cod_flag = 1 THEN 'COD' END
           ], lambda x: x IS NOT NULL), 1, 3), ', ') AS top_3_drivers,
           'discount_pct=' || CAST(round_even(coupon_discount_pct * 100, 0) / 100 AS VARCHAR)
               || '; payment_failures=' || CAST(coalesce(payment_fail_count_before_success, 0) AS VARCHAR)
               || '; device_reuse=' || coalesce(CAST(device_reuse_count AS VARCHAR), 'nan')
               || '; total_qty=' || coalesce(CAST(total_qty AS VARCHAR), 'nan') AS evidence_fields
    FROM ranked r
),
fact_out AS (
    SELECT *, CASE risk_band_v1 WHEN 'High' THEN 'Hold for manual review' WHEN 'Medium' THEN 'Call verification'
                  ELSE 'Auto process' END AS recommended_action
    FROM fact
)
