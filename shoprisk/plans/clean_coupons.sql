SELECT * FROM c_coupons
