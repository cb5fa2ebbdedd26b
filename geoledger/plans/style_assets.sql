-- Style asset files of the style each dataset view uses, base64 with a line feed after each full 76-character run.
WITH a AS (
    SELECT p.dp_id, u.a.file_name AS path,
           regexp_replace(base64(u.a.file_content), '([A-Za-z0-9+/]{76})', '\1' || chr(10), 'g') AS b64
    FROM products p, unnest(p.style_assets) AS u(a)
    WHERE p.dtype = 'datasetview' AND u.a.is_for_server = (p.style_desktop IS NULL)
)
SELECT dp_id, list({'path': path, 'base64': b64} ORDER BY path ASC NULLS FIRST, b64 ASC NULLS FIRST) AS assets
FROM a GROUP BY dp_id
