-- Numeric properties of scoped objects of snapshot 1: rows and sum per labelled
-- group, with the exact sum.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.objtyp FROM code_keys k
  WHERE k.snap = 1 AND EXISTS (SELECT 1 FROM objpro p WHERE p.snap = 1 AND p.idobj = k.idkey)),
props AS (SELECT DISTINCT * FROM objinf WHERE snap = 1),
sums AS (
  SELECT s.objtyp, d.inftyp, d.infsubtyp, count(*) AS n, sum(CAST(d.infval AS HUGEINT)) AS raw
  FROM props d JOIN scoped s ON s.idkey = d.idobj
  WHERE NOT ((d.inftyp = 3 AND d.infsubtyp = 0) OR (d.inftyp = 4 AND d.infsubtyp = 0))
  GROUP BY s.objtyp, d.inftyp, d.infsubtyp)
SELECT c.objtyp AS object_type, c.inftyp AS prop_type, c.infsubtyp AS prop_sub_type,
       CAST(c.n AS BIGINT) AS value,
       CAST(c.raw AS BIGINT) AS total,
       t.objtypstr AS object_type_str, r.dsc AS prop_type_str, t.lngstr AS language
FROM sums c
JOIN objtypstr t ON t.objtyp = c.objtyp
JOIN objdscref r ON r.inftyp = c.inftyp AND r.infsubtyp = c.infsubtyp
