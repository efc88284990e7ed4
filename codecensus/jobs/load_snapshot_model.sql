-- Distinct rows of each table in snapshot 1 (lookup tables whole).
SELECT 'code_keys' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM code_keys WHERE snap = 1)
UNION ALL SELECT 'objpro', count(*) FROM (SELECT DISTINCT * FROM objpro WHERE snap = 1)
UNION ALL SELECT 'objdsc', count(*) FROM (SELECT DISTINCT * FROM objdsc WHERE snap = 1)
UNION ALL SELECT 'objinf', count(*) FROM (SELECT DISTINCT * FROM objinf WHERE snap = 1)
UNION ALL SELECT 'acc', count(*) FROM (SELECT DISTINCT * FROM acc WHERE snap = 1)
UNION ALL SELECT 'objects', count(*) FROM (SELECT DISTINCT * FROM objects WHERE snap = 1)
UNION ALL SELECT 'sys_package_version', count(*) FROM (SELECT DISTINCT * FROM sys_package_version WHERE snap = 1)
UNION ALL SELECT 'objtypstr', count(*) FROM (SELECT DISTINCT * FROM objtypstr)
UNION ALL SELECT 'objdscref', count(*) FROM (SELECT DISTINCT * FROM objdscref)
UNION ALL SELECT 'csv_linktype', count(*) FROM (SELECT DISTINCT * FROM csv_linktype)
