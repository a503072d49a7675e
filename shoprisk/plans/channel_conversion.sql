, conv AS (SELECT DISTINCT session_id FROM c_orders WHERE session_id IS NOT NULL)
SELECT trim(lower(channel)) AS channel, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE session_id IN (SELECT session_id FROM conv)) AS BIGINT) AS converting_sessions,
       (count(*) FILTER (WHERE session_id IN (SELECT session_id FROM conv))) / count(*) AS conversion_rate
FROM c_sessions GROUP BY 1
