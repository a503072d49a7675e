SELECT order_id, refund_flag, refund_count, refund_amount FROM joined
