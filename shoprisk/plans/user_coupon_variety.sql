SELECT user_id, coupon_variety FROM coupon_variety
