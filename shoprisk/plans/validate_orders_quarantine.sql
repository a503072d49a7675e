-- standalone
WITH versions AS (SELECT order_id, count(*) AS v FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id),
r AS (
    SELECT o.order_id,
           o.order_ts IS NULL AS missing_order_ts,
           o.session_id IS NULL AS missing_session,
           coalesce(o.net_amount <> o.gross_amount - coalesce(o.discount_amount, 0), true) AS net_mismatch,
           coalesce(o.discount_amount > o.gross_amount, false) AS discount_above_gross,
           o.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) OR o.user_id IS NULL AS unknown_user,
           NOT coalesce(regexp_full_match(o.shipping_pincode, '[0-9]{6}'), false) AS bad_pincode,
           o.coupon_id IS NOT NULL AND o.coupon_id NOT IN (SELECT coupon_id FROM coupons WHERE coupon_id IS NOT NULL) AS unknown_coupon,
           v.v > 1 AS conflicting_versions
    FROM shop_orders o JOIN versions v ON o.order_id = v.order_id
),
per AS (
    SELECT order_id, count(*) AS n_rows, bool_or(missing_order_ts) AS a, bool_or(missing_session) AS b,
           bool_or(net_mismatch) AS c, bool_or(discount_above_gross) AS d, bool_or(unknown_user) AS e,
           bool_or(bad_pincode) AS f, bool_or(unknown_coupon) AS g, bool_or(conflicting_versions) AS h
    FROM r GROUP BY order_id
)
SELECT order_id, list_filter([CASE WHEN a THEN 'missing_order_ts' END, CASE WHEN b THEN 'missing_session' END,
                              CASE WHEN c THEN 'net_mismatch' END, CASE WHEN d THEN 'discount_above_gross' END,
                              CASE WHEN e THEN 'unknown_user' END, CASE WHEN f THEN 'bad_pincode' END,
                              CASE WHEN g THEN 'unknown_coupon' END, CASE WHEN h THEN 'conflicting_versions' END],
                             lambda x: x IS NOT NULL) AS reasons,
       CAST(n_rows AS BIGINT) AS n_rows
FROM per WHERE a OR b OR c OR d OR e OR f OR g OR h
