-- Template stem (name up to its first dot) and master file path of each report dependency.
SELECT dep_id, split_part(name, '.', 1) AS template,
       coalesce(split_part(name, '.', 1), '') || '/master' AS report_filename
FROM dependencies WHERE dtype = 'report'
