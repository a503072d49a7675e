, outcomes AS (SELECT *, CASE WHEN refund_flag = 1 OR rto_flag = 1 THEN 1 ELSE 0 END AS is_bad, CAST(refund_amount + CASE WHEN rto_flag = 1 AND refund_flag = 0 THEN net_amount ELSE 0 END AS DECIMAL(28, 2)) AS order_loss FROM fact_out)
SELECT risk_band, CAST(count(*) AS BIGINT) AS orders, CAST(sum(is_bad) AS BIGINT) AS bad_orders,
       sum(is_bad) / count(*) AS bad_rate, CAST(sum(order_loss) AS DECIMAL(28, 2)) AS loss
FROM outcomes GROUP BY risk_band
