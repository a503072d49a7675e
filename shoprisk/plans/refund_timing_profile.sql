, delivered AS (
    SELECT order_id, min(shipment_ts) AS delivered_ts FROM c_shipments
    WHERE shipment_status = 'delivered' AND shipment_ts IS NOT NULL GROUP BY order_id
),
r AS (
    SELECT f.refund_status, f.refund_ts, d.delivered_ts,
           CAST(floor(date_diff('second', o.order_ts, f.refund_ts) / 86400.0) AS INTEGER) AS days
    FROM c_refunds f JOIN c_orders o ON f.order_id = o.order_id
    LEFT JOIN delivered d ON f.order_id = d.order_id
)
SELECT trim(lower(refund_status)) AS refund_status, CAST(count(*) AS BIGINT) AS requests, avg(days) AS avg_days,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS p50_days, quantile_cont(CAST(days AS DOUBLE), 0.9) AS p90_days,
       min(days) AS min_days, max(days) AS max_days,
       CAST(count(*) FILTER (WHERE refund_ts < delivered_ts) AS BIGINT) AS before_delivery,
       CAST(count(*) FILTER (WHERE delivered_ts IS NULL) AS BIGINT) AS never_delivered
FROM r GROUP BY 1
