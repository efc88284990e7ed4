-- Distinct string-property rows of scoped objects of snapshot 1 per labelled group.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.objtyp FROM code_keys k
  WHERE k.snap = 1 AND EXISTS (SELECT 1 FROM objpro p WHERE p.snap = 1 AND p.idobj = k.idkey)),
props AS (SELECT DISTINCT * FROM objdsc WHERE snap = 1),
counts AS (
  SELECT s.objtyp, d.inftyp, d.infsubtyp, count(*) AS n
  FROM props d JOIN scoped s ON s.idkey = d.idobj
  GROUP BY s.objtyp, d.inftyp, d.infsubtyp)
SELECT c.objtyp AS object_type, c.inftyp AS prop_type, c.infsubtyp AS prop_sub_type,
       CAST(c.n AS BIGINT) AS value, t.objtypstr AS object_type_str, r.dsc AS prop_type_str,
       t.lngstr AS language
FROM counts c
JOIN objtypstr t ON t.objtyp = c.objtyp
JOIN objdscref r ON r.inftyp = c.inftyp AND r.infsubtyp = c.infsubtyp
