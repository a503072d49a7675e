SELECT o.order_id, o.order_ts, o.net_amount, CASE WHEN r.refund_count > 0 THEN 1 ELSE 0 END AS refund_flag,
       CAST(coalesce(r.refund_amount, 0) AS DECIMAL(28, 2)) AS refund_amount, coalesce(s.rto_flag, 0) AS rto_flag,
       CAST(coalesce(r.refund_amount, 0) + CASE WHEN s.rto_flag = 1 AND r.refund_count IS NULL THEN o.net_amount ELSE 0 END AS DECIMAL(28, 2)) AS loss
FROM c_orders o LEFT JOIN refund_totals r ON o.order_id = r.order_id LEFT JOIN ship_totals s ON o.order_id = s.order_id
