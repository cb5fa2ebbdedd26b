-- Address snapshot after applying every successful, well-formed edit request of the log in (ts, req_id) order.
WITH base AS (
    SELECT DISTINCT addr_id, strassenname, hausnummer, plz, ortschaft, lage_x, lage_y FROM addresses
), raw AS (
    SELECT DISTINCT req_id, ts, payload FROM request_log WHERE action = 'edit' AND status = 200
), e AS (
    SELECT req_id, ts, payload ->> '$.op' AS op, CAST(payload ->> '$.id' AS BIGINT) AS addr_id,
           coalesce(list_contains(json_keys(payload, '$.attrs'), 'strassenname'), false) AS has_s,
           payload ->> '$.attrs.strassenname' AS s,
           coalesce(list_contains(json_keys(payload, '$.attrs'), 'hausnummer'), false) AS has_h,
           payload ->> '$.attrs.hausnummer' AS h
    FROM raw
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')
      AND payload ->> '$.op' IN ('create', 'update', 'delete')
), resets AS (
    SELECT addr_id, arg_max({'op': op, 'has_s': has_s, 's': s, 'has_h': has_h, 'h': h}, (ts, req_id)) AS r,
           max((ts, req_id)) AS reset_ord
    FROM e WHERE op IN ('create', 'delete') GROUP BY addr_id
), upd AS (
    SELECT e.* FROM e LEFT JOIN resets USING (addr_id)
    WHERE e.op = 'update' AND (resets.reset_ord IS NULL OR (e.ts, e.req_id) > resets.reset_ord)
), upd_s AS (
    SELECT addr_id, arg_max(s, (ts, req_id)) AS s FROM upd WHERE has_s GROUP BY addr_id
), upd_h AS (
    SELECT addr_id, arg_max(h, (ts, req_id)) AS h FROM upd WHERE has_h GROUP BY addr_id
), ids AS (
    SELECT addr_id FROM base UNION SELECT addr_id FROM resets
), state AS (
    SELECT i.addr_id, r.r, b.addr_id IS NOT NULL AS in_base, b.*
    FROM ids i LEFT JOIN resets r USING (addr_id) LEFT JOIN base b USING (addr_id)
)
SELECT st.addr_id,
       CASE WHEN us.addr_id IS NOT NULL THEN us.s
            WHEN st.r.op = 'create' THEN CASE WHEN st.r.has_s THEN st.r.s END ELSE st.strassenname END AS strassenname,
       CASE WHEN uh.addr_id IS NOT NULL THEN uh.h
            WHEN st.r.op = 'create' THEN CASE WHEN st.r.has_h THEN st.r.h END ELSE st.hausnummer END AS hausnummer,
       CASE WHEN st.r.op = 'create' THEN NULL ELSE st.plz END AS plz,
       CASE WHEN st.r.op = 'create' THEN NULL ELSE st.ortschaft END AS ortschaft,
       CASE WHEN st.r.op = 'create' THEN NULL ELSE st.lage_x END AS lage_x,
       CASE WHEN st.r.op = 'create' THEN NULL ELSE st.lage_y END AS lage_y
FROM state st LEFT JOIN upd_s us USING (addr_id) LEFT JOIN upd_h uh USING (addr_id)
WHERE coalesce(st.r.op, '') <> 'delete' AND (st.r.op = 'create' OR st.in_base)
