, outcomes AS (SELECT *, CASE WHEN refund_flag = 1 OR rto_flag = 1 THEN 1 ELSE 0 END AS is_bad, CAST(refund_amount + CASE WHEN rto_flag = 1 AND refund_flag = 0 THEN net_amount ELSE 0 END AS DECIMAL(28, 2)) AS order_loss FROM fact_out), t AS (SELECT *, cod_flag = 1 AND net_amount > 2000 AS touched FROM outcomes)
SELECT CAST(count(*) FILTER (WHERE touched) AS BIGINT) AS touched_orders,
       CAST(coalesce(sum(net_amount) FILTER (WHERE touched), 0) AS DECIMAL(28, 2)) AS touched_net_amount,
       CAST(coalesce(sum(order_loss) FILTER (WHERE touched), 0) AS DECIMAL(28, 2)) AS touched_loss,
       CAST(coalesce(sum(order_loss), 0) AS DECIMAL(28, 2)) AS total_loss,
       CASE WHEN coalesce(sum(order_loss), 0) <> 0 THEN CAST(coalesce(sum(order_loss) FILTER (WHERE touched), 0) AS DOUBLE) / CAST(sum(order_loss) AS DOUBLE) END AS loss_share
FROM t
