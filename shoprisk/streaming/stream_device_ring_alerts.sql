-- standalone
WITH visits AS (
    SELECT device_id, user_id, session_ts, session_id FROM sessions
    WHERE device_id IS NOT NULL AND user_id IS NOT NULL AND session_ts IS NOT NULL
),
firsts AS (
    SELECT device_id, user_id, session_ts FROM visits
    QUALIFY row_number() OVER (PARTITION BY device_id, user_id ORDER BY session_ts, session_id) = 1
),
numbered AS (
    SELECT device_id, session_ts,
           row_number() OVER (PARTITION BY device_id ORDER BY session_ts, session_id, user_id) AS n,
           count(*) OVER (PARTITION BY device_id) AS c
    FROM (SELECT f.device_id, f.user_id, f.session_ts,
                 (SELECT min(session_id) FROM visits v WHERE v.device_id = f.device_id AND v.user_id = f.user_id
                  AND v.session_ts = f.session_ts) AS session_id
          FROM firsts f)
)
SELECT device_id, CAST(c AS BIGINT) AS distinct_users, max(CASE WHEN n = 4 THEN session_ts END) AS alert_ts
FROM numbered WHERE c >= 4 GROUP BY device_id, c
