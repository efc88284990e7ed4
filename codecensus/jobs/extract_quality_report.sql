-- Per extract table and snapshot: copies beyond the first of repeated rows, distinct rows
-- with a NULL in each column, ids held by several distinct rows, and links whose callee
-- is not an object of the same snapshot; only counts above 0.
WITH d_code_keys AS (SELECT idkey, snap, objtyp, keynam, extracted_at, count(*) AS copies FROM code_keys GROUP BY ALL),
d_objpro AS (SELECT idobj, idpro, prop, snap, extracted_at, count(*) AS copies FROM objpro GROUP BY ALL),
d_objdsc AS (SELECT idobj, inftyp, infsubtyp, infval, snap, extracted_at, count(*) AS copies FROM objdsc GROUP BY ALL),
d_objinf AS (SELECT idobj, inftyp, infsubtyp, infval, snap, extracted_at, count(*) AS copies FROM objinf GROUP BY ALL),
d_acc AS (SELECT idacc, idclr, idcle, acctyplo, acctyphi, accknd, prop, snap, extracted_at, count(*) AS copies FROM acc GROUP BY ALL),
d_objects AS (SELECT idkey, objtyp, idshortnam, snap, extracted_at, count(*) AS copies FROM objects GROUP BY ALL),
profile AS (
SELECT 'code_keys' AS table_name, snap, 'repeated_row' AS problem, CAST(sum(copies - 1) AS BIGINT) AS n FROM d_code_keys GROUP BY snap
UNION ALL
SELECT 'code_keys', snap, 'null_idkey', count(*) FILTER (WHERE idkey IS NULL) FROM d_code_keys GROUP BY snap
UNION ALL
SELECT 'code_keys', snap, 'null_snap', count(*) FILTER (WHERE snap IS NULL) FROM d_code_keys GROUP BY snap
UNION ALL
SELECT 'code_keys', snap, 'null_objtyp', count(*) FILTER (WHERE objtyp IS NULL) FROM d_code_keys GROUP BY snap
UNION ALL
SELECT 'code_keys', snap, 'null_keynam', count(*) FILTER (WHERE keynam IS NULL) FROM d_code_keys GROUP BY snap
UNION ALL
SELECT 'code_keys', snap, 'null_extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM d_code_keys GROUP BY snap
UNION ALL
SELECT 'code_keys', snap, 'duplicate_id', count(*) FROM (SELECT snap, idkey FROM d_code_keys WHERE idkey IS NOT NULL GROUP BY snap, idkey HAVING count(*) > 1) g GROUP BY snap
UNION ALL
SELECT 'objpro' AS table_name, snap, 'repeated_row' AS problem, CAST(sum(copies - 1) AS BIGINT) AS n FROM d_objpro GROUP BY snap
UNION ALL
SELECT 'objpro', snap, 'null_idobj', count(*) FILTER (WHERE idobj IS NULL) FROM d_objpro GROUP BY snap
UNION ALL
SELECT 'objpro', snap, 'null_idpro', count(*) FILTER (WHERE idpro IS NULL) FROM d_objpro GROUP BY snap
UNION ALL
SELECT 'objpro', snap, 'null_prop', count(*) FILTER (WHERE prop IS NULL) FROM d_objpro GROUP BY snap
UNION ALL
SELECT 'objpro', snap, 'null_snap', count(*) FILTER (WHERE snap IS NULL) FROM d_objpro GROUP BY snap
UNION ALL
SELECT 'objpro', snap, 'null_extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM d_objpro GROUP BY snap
UNION ALL
SELECT 'objdsc' AS table_name, snap, 'repeated_row' AS problem, CAST(sum(copies - 1) AS BIGINT) AS n FROM d_objdsc GROUP BY snap
UNION ALL
SELECT 'objdsc', snap, 'null_idobj', count(*) FILTER (WHERE idobj IS NULL) FROM d_objdsc GROUP BY snap
UNION ALL
SELECT 'objdsc', snap, 'null_inftyp', count(*) FILTER (WHERE inftyp IS NULL) FROM d_objdsc GROUP BY snap
UNION ALL
SELECT 'objdsc', snap, 'null_infsubtyp', count(*) FILTER (WHERE infsubtyp IS NULL) FROM d_objdsc GROUP BY snap
UNION ALL
SELECT 'objdsc', snap, 'null_infval', count(*) FILTER (WHERE infval IS NULL) FROM d_objdsc GROUP BY snap
UNION ALL
SELECT 'objdsc', snap, 'null_snap', count(*) FILTER (WHERE snap IS NULL) FROM d_objdsc GROUP BY snap
UNION ALL
SELECT 'objdsc', snap, 'null_extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM d_objdsc GROUP BY snap
UNION ALL
SELECT 'objinf' AS table_name, snap, 'repeated_row' AS problem, CAST(sum(copies - 1) AS BIGINT) AS n FROM d_objinf GROUP BY snap
UNION ALL
SELECT 'objinf', snap, 'null_idobj', count(*) FILTER (WHERE idobj IS NULL) FROM d_objinf GROUP BY snap
UNION ALL
SELECT 'objinf', snap, 'null_inftyp', count(*) FILTER (WHERE inftyp IS NULL) FROM d_objinf GROUP BY snap
UNION ALL
SELECT 'objinf', snap, 'null_infsubtyp', count(*) FILTER (WHERE infsubtyp IS NULL) FROM d_objinf GROUP BY snap
UNION ALL
SELECT 'objinf', snap, 'null_infval', count(*) FILTER (WHERE infval IS NULL) FROM d_objinf GROUP BY snap
UNION ALL
SELECT 'objinf', snap, 'null_snap', count(*) FILTER (WHERE snap IS NULL) FROM d_objinf GROUP BY snap
UNION ALL
SELECT 'objinf', snap, 'null_extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM d_objinf GROUP BY snap
UNION ALL
SELECT 'acc' AS table_name, snap, 'repeated_row' AS problem, CAST(sum(copies - 1) AS BIGINT) AS n FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_idacc', count(*) FILTER (WHERE idacc IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_idclr', count(*) FILTER (WHERE idclr IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_idcle', count(*) FILTER (WHERE idcle IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_acctyplo', count(*) FILTER (WHERE acctyplo IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_acctyphi', count(*) FILTER (WHERE acctyphi IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_accknd', count(*) FILTER (WHERE accknd IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_prop', count(*) FILTER (WHERE prop IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_snap', count(*) FILTER (WHERE snap IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'null_extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM d_acc GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'duplicate_id', count(*) FROM (SELECT snap, idacc FROM d_acc WHERE idacc IS NOT NULL GROUP BY snap, idacc HAVING count(*) > 1) g GROUP BY snap
UNION ALL
SELECT 'objects' AS table_name, snap, 'repeated_row' AS problem, CAST(sum(copies - 1) AS BIGINT) AS n FROM d_objects GROUP BY snap
UNION ALL
SELECT 'objects', snap, 'null_idkey', count(*) FILTER (WHERE idkey IS NULL) FROM d_objects GROUP BY snap
UNION ALL
SELECT 'objects', snap, 'null_objtyp', count(*) FILTER (WHERE objtyp IS NULL) FROM d_objects GROUP BY snap
UNION ALL
SELECT 'objects', snap, 'null_idshortnam', count(*) FILTER (WHERE idshortnam IS NULL) FROM d_objects GROUP BY snap
UNION ALL
SELECT 'objects', snap, 'null_snap', count(*) FILTER (WHERE snap IS NULL) FROM d_objects GROUP BY snap
UNION ALL
SELECT 'objects', snap, 'null_extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM d_objects GROUP BY snap
UNION ALL
SELECT 'objects', snap, 'duplicate_id', count(*) FROM (SELECT snap, idkey FROM d_objects WHERE idkey IS NOT NULL GROUP BY snap, idkey HAVING count(*) > 1) g GROUP BY snap
UNION ALL
SELECT 'acc', snap, 'dangling_callee', count(*) FROM d_acc a WHERE NOT EXISTS (SELECT 1 FROM code_keys k WHERE k.snap = a.snap AND k.idkey = a.idcle) GROUP BY snap)
SELECT table_name, CAST(snap AS INTEGER) AS snap, problem, CAST(n AS BIGINT) AS n FROM profile WHERE n > 0
