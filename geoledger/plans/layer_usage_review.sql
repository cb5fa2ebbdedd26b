-- Requests, users and last use of every live product, directly or through products above it.
WITH RECURSIVE above(dp_id, top) AS (
    SELECT dp_id, dp_id FROM products
    UNION
    SELECT a.dp_id, e.parent_id FROM above a JOIN product_edges e ON e.child_id = a.top
), req AS (
    SELECT DISTINCT ON (req_id) req_id, ts, user_name, layers FROM request_log WHERE status < 400 AND layers IS NOT NULL
), named AS (
    SELECT DISTINCT req_id, ts, user_name, u.l AS layer FROM req, unnest(layers) AS u(l)
), hits AS (
    SELECT a.dp_id, n.req_id, any_value(n.ts) AS ts, any_value(n.user_name) AS user_name, bool_or(a.top = a.dp_id) AS direct
    FROM named n JOIN products p ON p.identifier = n.layer JOIN above a ON a.top = p.dp_id
    GROUP BY a.dp_id, n.req_id
)
SELECT p.dp_id, p.identifier, count(*) FILTER (WHERE h.direct) AS direct_requests, count(h.req_id) AS all_requests,
       count(DISTINCT h.user_name) AS users, max(h.ts) AS last_used
FROM products p LEFT JOIN hits h ON h.dp_id = p.dp_id
WHERE p.pub_scope <> 'deleted'
GROUP BY p.dp_id, p.identifier
