-- Sessions per known user: a gap of more than thirty minutes starts a new one.
WITH r AS (
    SELECT DISTINCT req_id, user_name, ts, action FROM request_log WHERE user_name IS NOT NULL
), g AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM r WINDOW w AS (PARTITION BY user_name ORDER BY ts, req_id)
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY user_name ORDER BY ts, req_id) AS sid FROM g
)
SELECT user_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests,
       count(DISTINCT action) AS n_actions
FROM s GROUP BY user_name, sid
