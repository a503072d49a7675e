SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT 'shipping_city_tier' AS column_name, shipping_city_tier AS value FROM fact_out
    UNION ALL SELECT 'high_discount_flag', CAST(high_discount_flag AS VARCHAR) FROM fact_out
    UNION ALL SELECT 'risk_band', risk_band FROM fact_out
) GROUP BY ALL
