-- Terms each single actor offers: a load-time searchable view to itself and to each facade edge naming it.
WITH src AS (
    SELECT dp_id, coalesce(search_facet, identifier) AS term
    FROM products WHERE dtype = 'datasetview' AND search_type = '2_if_loaded'
), got AS (
    SELECT dp_id AS sa_id, term FROM src
    UNION ALL
    SELECT e.parent_id, s.term FROM product_edges e JOIN src s ON e.child_id = s.dp_id
    WHERE e.edge_kind = 'facade'
)
SELECT sa_id, list(term ORDER BY term) AS terms FROM got GROUP BY sa_id
