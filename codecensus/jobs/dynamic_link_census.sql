-- Dynamic links (kind 0, code above 0) between scoped objects of snapshot 1 per
-- labelled group and raw code; status I for code 1, otherwise E.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.objtyp FROM code_keys k
  WHERE k.snap = 1 AND EXISTS (SELECT 1 FROM objpro p WHERE p.snap = 1 AND p.idobj = k.idkey)),
links AS (SELECT DISTINCT * FROM acc WHERE snap = 1 AND accknd = 0 AND prop > 0),
counts AS (
  SELECT c.objtyp AS caller, l.acctyplo, l.acctyphi, e.objtyp AS called, l.prop, count(*) AS n
  FROM links l JOIN scoped c ON c.idkey = l.idclr JOIN scoped e ON e.idkey = l.idcle
  GROUP BY 1, 2, 3, 4, 5)
SELECT g.caller AS caller_type, g.acctyplo AS link_type_lo, g.acctyphi AS link_type_hi,
       g.called AS called_type, CASE WHEN g.prop = 1 THEN 'I' ELSE 'E' END AS link_status,
       'Y' AS link_rf, CAST(g.n AS BIGINT) AS value, t1.objtypstr AS caller_type_str,
       (SELECT coalesce(staticdesc, 'xxx') FROM csv_linktype k
         WHERE k.acctyplo = g.acctyplo AND k.acctyphi = g.acctyphi) AS link_type_str,
       t2.objtypstr AS called_type_str, t1.lngstr AS language
FROM counts g JOIN objtypstr t1 ON t1.objtyp = g.caller JOIN objtypstr t2 ON t2.objtyp = g.called
