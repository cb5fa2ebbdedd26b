-- Live products (scope set and not the delete marker) with display title and load-time search term.
SELECT dp_id, identifier, coalesce(title, identifier) AS title, description,
       CASE WHEN dtype = 'datasetview' AND search_type = '2_if_loaded'
            THEN [coalesce(search_facet, identifier)] END AS searchterm
FROM products
WHERE pub_scope IS NOT NULL AND pub_scope <> 'deleted'
