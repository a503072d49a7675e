SELECT CAST(coalesce(sum(net_amount) FILTER (WHERE refund_flag = 1), 0) AS DECIMAL(28, 2)) AS refunded_loss FROM fact_out
