, outcomes AS (SELECT *, CASE WHEN refund_flag = 1 OR rto_flag = 1 THEN 1 ELSE 0 END AS is_bad, CAST(refund_amount + CASE WHEN rto_flag = 1 AND refund_flag = 0 THEN net_amount ELSE 0 END AS DECIMAL(28, 2)) AS order_loss FROM fact_out)
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE new_user_flag = 1) AS BIGINT) AS new_user_orders,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE new_user_flag = 1)) / count(*) END AS new_user_order_share,
       CAST(coalesce(sum(order_loss), 0) AS DECIMAL(28, 2)) AS loss,
       CAST(coalesce(sum(order_loss) FILTER (WHERE new_user_flag = 1), 0) AS DECIMAL(28, 2)) AS new_user_loss,
       CASE WHEN coalesce(sum(order_loss), 0) <> 0
            THEN CAST(coalesce(sum(order_loss) FILTER (WHERE new_user_flag = 1), 0) AS DOUBLE) / CAST(sum(order_loss) AS DOUBLE) END
           AS new_user_loss_share
FROM outcomes
