, seg AS (
    SELECT 'payment_method' AS dimension, payment_method AS value, net_amount, refund_flag, risk_score FROM fact_out
    UNION ALL SELECT 'shipping_city_tier', shipping_city_tier, net_amount, refund_flag, risk_score FROM fact_out
    UNION ALL SELECT 'new_user_flag', CAST(new_user_flag AS VARCHAR), net_amount, refund_flag, risk_score FROM fact_out
    UNION ALL SELECT 'device', session_device, net_amount, refund_flag, risk_score FROM fact_out
    UNION ALL SELECT 'channel', trim(lower(session_channel)), net_amount, refund_flag, risk_score FROM fact_out
    UNION ALL SELECT 'top_category', top_category, net_amount, refund_flag, risk_score FROM fact_out
),
per AS (
    SELECT dimension, value, CAST(count(*) AS BIGINT) AS orders,
           CAST(coalesce(sum(net_amount) FILTER (WHERE refund_flag = 1), 0) AS DECIMAL(28, 2)) AS refunded_net_amount,
           avg(risk_score) AS avg_risk_score
    FROM seg WHERE value IS NOT NULL GROUP BY dimension, value
),
seg_ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY refunded_net_amount DESC, value) AS INTEGER) AS rank_loss,
              CAST(row_number() OVER (PARTITION BY dimension ORDER BY avg_risk_score DESC, value) AS INTEGER) AS rank_score
    FROM per
)
SELECT * FROM seg_ranked WHERE rank_loss <= 3 OR rank_score <= 3
