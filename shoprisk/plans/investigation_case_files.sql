, held AS (SELECT order_id, session_id FROM fact_out WHERE recommended_action = 'Hold for manual review'),
events AS (
    SELECT h.order_id, 0 AS place, 'visit' AS event_type, s.session_id AS event_id, s.session_ts AS event_ts, s.device AS detail, CAST(NULL AS DECIMAL(18, 2)) AS amount
    FROM held h JOIN c_sessions s ON h.session_id = s.session_id
    UNION ALL SELECT o.order_id, 1, 'order', o.order_id, o.order_ts, o.coupon_id, o.net_amount FROM c_orders o SEMI JOIN held h ON o.order_id = h.order_id
    UNION ALL SELECT p.order_id, 2, 'payment', p.payment_id, p.attempt_ts, p.payment_status, p.amount FROM c_payments p SEMI JOIN held h ON p.order_id = h.order_id
    UNION ALL SELECT s.order_id, 3, 'shipment', s.shipment_id, s.shipment_ts, s.shipment_status, NULL FROM c_shipments s SEMI JOIN held h ON s.order_id = h.order_id
    UNION ALL SELECT r.order_id, 4, 'refund', r.refund_id, r.refund_ts, r.refund_status, r.refund_amount FROM c_refunds r SEMI JOIN held h ON r.order_id = h.order_id
)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY event_ts NULLS LAST, place, event_id, detail NULLS LAST, amount NULLS LAST) AS INTEGER) AS seq,
       event_type, event_id, event_ts, detail, amount
FROM events
