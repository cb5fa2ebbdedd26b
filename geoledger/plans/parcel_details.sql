-- Registered area, kind code, district and the office and surveyor addresses of each parcel.
WITH cur AS (
    SELECT * FROM parcels QUALIFY row_number() OVER (PARTITION BY egrid ORDER BY imported_at DESC) = 1
)
SELECT c.egrid, c.flaechenmass, CASE WHEN c.art_txt = 'Liegenschaft' THEN 0 ELSE 1 END AS art,
       r.aname AS grundbuch,
       r.amtschreiberei || chr(13) || chr(10) || r.amt || chr(13) || chr(10) || r.strasse || ' '
           || coalesce(r.hausnummer, '') || chr(13) || chr(10) || CAST(r.plz AS VARCHAR) || ' ' || r.ortschaft AS grundbuchamt,
       m.firma || chr(13) || chr(10) || coalesce(m.firma_zusatz, '') || chr(13) || chr(10) || m.strasse || ' '
           || m.hausnummer || chr(13) || chr(10) || CAST(m.plz AS VARCHAR) || ' ' || m.ortschaft AS nfgeometer
FROM cur c JOIN registry_districts r ON r.nbident = c.nbident JOIN municipalities m ON m.bfs_nr = c.bfs_nr
