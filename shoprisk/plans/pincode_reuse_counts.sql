SELECT shipping_pincode, pincode_reuse_count FROM pincode_reuse
