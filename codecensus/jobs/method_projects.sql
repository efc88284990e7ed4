-- Projects of snapshot 1 owning a selected method, with their names.
WITH sigs AS (
  SELECT idkey, idshortnam,
         CASE WHEN pos = 0 THEN idshortnam ELSE substr(idshortnam, pos + 1) END AS args
  FROM (SELECT DISTINCT o.idkey, o.idshortnam, strpos(o.idshortnam, '(') AS pos
        FROM objects o
        WHERE o.snap = 1 AND o.objtyp = 102 AND o.idshortnam IS NOT NULL
          AND o.idkey IN (SELECT idkey FROM code_keys WHERE snap = 1)) m
  WHERE length(CASE WHEN pos = 0 THEN idshortnam ELSE substr(idshortnam, pos) END) > 2
    AND strpos(CASE WHEN pos = 0 THEN idshortnam ELSE substr(idshortnam, pos) END, '99?') = 0),
projects AS (
  SELECT DISTINCT o.idpro, k.keynam AS pronam
  FROM objpro o JOIN sigs s ON s.idkey = o.idobj
  JOIN code_keys k ON k.snap = 1 AND k.idkey = o.idpro
  WHERE o.snap = 1 AND o.prop = 0)
SELECT * FROM projects
