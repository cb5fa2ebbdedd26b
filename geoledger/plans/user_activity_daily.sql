-- Daily request, error and edit counts per user name (anonymous traffic as its own group).
WITH r AS (SELECT DISTINCT * FROM request_log)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, user_name, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors, count(*) FILTER (WHERE action = 'edit') AS edits,
       max(ts) AS last_ts
FROM r GROUP BY CAST(timezone('UTC', ts) AS DATE), user_name
