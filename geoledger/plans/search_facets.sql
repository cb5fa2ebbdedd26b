-- Two fixed map facets plus one facet per live searchable dataset view.
SELECT 'foreground' AS name, 'Karte' AS filter_word, true AS is_default
UNION ALL
SELECT 'background', 'Hintergrundkarte', false
UNION ALL
SELECT coalesce(search_facet, identifier), search_filter_word, search_type = '3_always'
FROM products
WHERE dtype = 'datasetview' AND pub_scope IS NOT NULL AND pub_scope <> 'deleted'
  AND search_type IN ('2_if_loaded', '3_always')
