, outcomes AS (SELECT *, CASE WHEN refund_flag = 1 OR rto_flag = 1 THEN 1 ELSE 0 END AS is_bad, CAST(refund_amount + CASE WHEN rto_flag = 1 AND refund_flag = 0 THEN net_amount ELSE 0 END AS DECIMAL(28, 2)) AS order_loss FROM fact_out)
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(is_bad) AS BIGINT) AS bad_orders, CAST(sum(order_loss) AS DECIMAL(28, 2)) AS loss,
       CAST(count(*) FILTER (WHERE risk_band = 'High') AS BIGINT) AS flagged_orders,
       CAST(coalesce(sum(order_loss) FILTER (WHERE risk_band = 'High'), 0) AS DECIMAL(28, 2)) AS flagged_loss
FROM outcomes WHERE order_ts IS NOT NULL GROUP BY 1
