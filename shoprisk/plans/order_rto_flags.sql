SELECT order_id, shipment_count, rto_flag FROM joined
