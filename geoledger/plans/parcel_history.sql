-- Every state of each parcel with its period of validity and the columns that changed.
WITH v AS (
    SELECT egrid, imported_at, any_value({'nummer': nummer, 'art_txt': art_txt, 'flaechenmass': flaechenmass, 'bfs_nr': bfs_nr,
           'nbident': nbident, 'geometrie_wkt': geometrie_wkt, 'srid': srid}) AS s
    FROM parcels GROUP BY egrid, imported_at
), l AS (
    SELECT *, lag(s) OVER w AS b, row_number() OVER w AS k FROM v WINDOW w AS (PARTITION BY egrid ORDER BY imported_at)
), c AS (
    SELECT *, CASE WHEN k > 1 THEN list_filter([
        CASE WHEN s.art_txt IS DISTINCT FROM b.art_txt THEN 'art_txt' END,
        CASE WHEN s.bfs_nr IS DISTINCT FROM b.bfs_nr THEN 'bfs_nr' END,
        CASE WHEN s.flaechenmass IS DISTINCT FROM b.flaechenmass THEN 'flaechenmass' END,
        CASE WHEN s.geometrie_wkt IS DISTINCT FROM b.geometrie_wkt THEN 'geometrie_wkt' END,
        CASE WHEN s.nbident IS DISTINCT FROM b.nbident THEN 'nbident' END,
        CASE WHEN s.nummer IS DISTINCT FROM b.nummer THEN 'nummer' END,
        CASE WHEN s.srid IS DISTINCT FROM b.srid THEN 'srid' END], lambda x: x IS NOT NULL) END AS changed
    FROM l
)
SELECT egrid, row_number() OVER w AS version, imported_at AS valid_from, lead(imported_at) OVER w AS valid_to, changed,
       s.nummer AS nummer, s.art_txt AS art_txt, s.flaechenmass AS flaechenmass, s.bfs_nr AS bfs_nr, s.nbident AS nbident,
       s.geometrie_wkt AS geometrie_wkt, s.srid AS srid
FROM c WHERE changed IS NULL OR len(changed) > 0
WINDOW w AS (PARTITION BY egrid ORDER BY imported_at)
