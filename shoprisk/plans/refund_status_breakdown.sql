SELECT trim(lower(refund_status)) AS refund_status, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(refund_amount) AS DECIMAL(28, 2)) AS refund_amount,
       CAST(count(*) FILTER (WHERE refund_reason IS NULL) AS BIGINT) AS missing_reason
FROM c_refunds GROUP BY 1
