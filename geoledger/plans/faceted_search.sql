-- Every logged search answered at once: all-terms match, facet by filter word or defaults, top 25 hits.
WITH docs AS (
    SELECT coalesce(search_facet, identifier) AS facet, dp_id AS doc_key, coalesce(title, '') AS txt
    FROM products
    WHERE pub_scope IS NOT NULL AND pub_scope <> 'deleted' AND dtype = 'datasetview'
      AND search_type IN ('2_if_loaded', '3_always')
    UNION ALL
    SELECT coalesce(search_facet, identifier), dp_id, coalesce(description, '')
    FROM products
    WHERE pub_scope IS NOT NULL AND pub_scope <> 'deleted' AND dtype = 'datasetview'
      AND search_type IN ('2_if_loaded', '3_always')
    UNION ALL
    SELECT 'parcel', egrid, egrid || ' ' || coalesce(nummer, '')
    FROM parcels QUALIFY row_number() OVER (PARTITION BY egrid ORDER BY imported_at DESC) = 1
    UNION ALL
    SELECT 'address', CAST(addr_id AS VARCHAR),
           concat_ws(' ', strassenname, hausnummer, CAST(plz AS VARCHAR), ortschaft)
    FROM addresses
), postings AS (
    SELECT DISTINCT facet, t.token, doc_key
    FROM docs, unnest(regexp_split_to_array(lower(txt), '[^\p{L}\p{N}]+')) AS t(token)
    WHERE t.token <> ''
), facets AS (
    SELECT 'foreground' AS name, 'Karte' AS filter_word, true AS is_default
    UNION ALL SELECT 'background', 'Hintergrundkarte', false
    UNION ALL
    SELECT coalesce(search_facet, identifier), search_filter_word, search_type = '3_always'
    FROM products
    WHERE dtype = 'datasetview' AND pub_scope IS NOT NULL AND pub_scope <> 'deleted'
      AND search_type IN ('2_if_loaded', '3_always')
), q AS (
    SELECT DISTINCT req_id, payload FROM request_log WHERE action = 'search'
), qt AS (
    SELECT DISTINCT q.req_id, t.token
    FROM q, unnest(regexp_split_to_array(lower(coalesce(payload, '')), '[^\p{L}\p{N}]+')) AS t(token)
    WHERE t.token <> ''
), picked AS (
    SELECT DISTINCT qt.req_id, qt.token, f.name AS facet
    FROM qt JOIN facets f ON lower(f.filter_word) = qt.token
), terms AS (
    SELECT req_id, token FROM qt WHERE (req_id, token) NOT IN (SELECT req_id, token FROM picked)
), need AS (
    SELECT req_id, count(*) AS n FROM terms GROUP BY req_id
), targets AS (
    SELECT DISTINCT req_id, facet FROM picked
    UNION ALL
    SELECT n.req_id, d.facet
    FROM need n,
         (SELECT DISTINCT name AS facet FROM facets WHERE is_default
          UNION SELECT 'parcel' UNION SELECT 'address') d
    WHERE n.req_id NOT IN (SELECT req_id FROM picked)
), hits AS (
    SELECT t.req_id, t.facet, p.doc_key
    FROM targets t JOIN need n ON n.req_id = t.req_id
    JOIN terms tm ON tm.req_id = t.req_id
    JOIN postings p ON p.facet = t.facet AND p.token = tm.token
    GROUP BY t.req_id, t.facet, p.doc_key, n.n
    HAVING count(*) = n.n
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY req_id, facet) AS hit_count,
           CAST(row_number() OVER (PARTITION BY req_id ORDER BY facet, doc_key) AS INTEGER) AS rank
    FROM hits
)
SELECT req_id, rank, facet, doc_key, hit_count FROM counted WHERE rank <= 25
