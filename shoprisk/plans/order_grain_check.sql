SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS n_keys,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM shop_orders) AS n_raw_keys,
       count(*) = count(DISTINCT order_id) AND count(DISTINCT order_id) = (SELECT count(DISTINCT order_id) FROM shop_orders) AS ok
FROM fact_out
