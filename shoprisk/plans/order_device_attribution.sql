, own AS (SELECT o.order_id, o.user_id, o.order_ts, s.device_id AS visit_device_id FROM c_orders o LEFT JOIN c_sessions s ON o.session_id = s.session_id),
earlier AS (
    SELECT own.order_id, s.device_id
    FROM own JOIN c_sessions s ON own.user_id = s.user_id AND s.session_ts <= own.order_ts
    WHERE s.device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY own.order_id ORDER BY s.session_ts DESC, s.session_id DESC) = 1
)
SELECT own.order_id, own.visit_device_id, coalesce(own.visit_device_id, e.device_id) AS device_id,
       CASE WHEN own.visit_device_id IS NOT NULL THEN 'order visit' WHEN e.device_id IS NOT NULL THEN 'earlier visit' END AS device_source,
       d.device_reuse_count
FROM own LEFT JOIN earlier e ON own.order_id = e.order_id
LEFT JOIN device_reuse d ON coalesce(own.visit_device_id, e.device_id) = d.device_id
