-- Distinct postings (facet, token, document) of searchable views, current parcels and addresses.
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
)
SELECT DISTINCT facet, t.token, doc_key
FROM docs, unnest(regexp_split_to_array(lower(txt), '[^\p{L}\p{N}]+')) AS t(token)
WHERE t.token <> ''
