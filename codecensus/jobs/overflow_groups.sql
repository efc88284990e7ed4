-- Numeric groups of scoped objects of snapshot 1, labelled or not, whose sum
-- leaves the 32-bit range.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.objtyp FROM code_keys k
  WHERE k.snap = 1 AND EXISTS (SELECT 1 FROM objpro p WHERE p.snap = 1 AND p.idobj = k.idkey)),
props AS (SELECT DISTINCT * FROM objinf WHERE snap = 1),
sums AS (
  SELECT s.objtyp, d.inftyp, d.infsubtyp, sum(CAST(d.infval AS HUGEINT)) AS raw
  FROM props d JOIN scoped s ON s.idkey = d.idobj
  WHERE NOT ((d.inftyp = 3 AND d.infsubtyp = 0) OR (d.inftyp = 4 AND d.infsubtyp = 0))
  GROUP BY s.objtyp, d.inftyp, d.infsubtyp)
SELECT objtyp AS object_type, inftyp AS prop_type, infsubtyp AS prop_sub_type,
       CAST(raw AS BIGINT) AS raw_total
FROM sums WHERE raw < -2147483648 OR raw > 2147483647
