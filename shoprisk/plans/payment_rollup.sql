SELECT order_id, payment_fail_count_before_success, payment_method FROM payment_rollup
