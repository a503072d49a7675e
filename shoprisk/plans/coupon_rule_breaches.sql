, allowed_lines AS (
    SELECT DISTINCT f.order_id FROM fact_out f
    JOIN c_items i ON i.order_id = f.order_id
    JOIN c_products p ON p.product_id = i.product_id
    WHERE f.allowed_category IS NOT NULL AND p.category = f.allowed_category
),
checked AS (
    SELECT order_id, coupon_id,
           coupon_type IS NULL AS unknown_coupon,
           coupon_type IS NOT NULL AND coalesce(CAST(order_ts AS DATE) < start_date OR CAST(order_ts AS DATE) > end_date, false) AS outside_validity,
           coupon_type IS NOT NULL AND coalesce(gross_amount < min_cart_value, false) AS below_min_cart,
           coupon_type IS NOT NULL AND coalesce(discount_amount > max_discount, false) AS discount_above_cap,
           coupon_type IS NOT NULL AND coalesce(new_user_only = 1 AND new_user_flag = 0, false) AS not_new_user,
           coupon_type IS NOT NULL AND allowed_category IS NOT NULL AND order_id NOT IN (SELECT order_id FROM allowed_lines)
               AS category_not_allowed
    FROM fact_out WHERE coupon_id <> 'NO_COUPON'
),
listed AS (
    SELECT order_id, coupon_id,
           list_filter([CASE WHEN unknown_coupon THEN 'unknown_coupon' END,
                        CASE WHEN outside_validity THEN 'outside_validity' END,
                        CASE WHEN below_min_cart THEN 'below_min_cart' END,
                        CASE WHEN discount_above_cap THEN 'discount_above_cap' END,
                        CASE WHEN not_new_user THEN 'not_new_user' END,
                        CASE WHEN category_not_allowed THEN 'category_not_allowed' END], lambda x: x IS NOT NULL) AS breaches
    FROM checked
)
SELECT order_id, coupon_id, breaches, CAST(len(breaches) AS INTEGER) AS n_breaches FROM listed WHERE len(breaches) > 0
