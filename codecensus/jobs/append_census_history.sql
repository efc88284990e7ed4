-- The object census of snapshot 0 stored under run 1 and type B.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.snap, k.objtyp FROM code_keys k
  WHERE EXISTS (SELECT 1 FROM objpro p WHERE p.snap = k.snap AND p.idobj = k.idkey)),
cut AS (SELECT max(idkey) AS c FROM code_keys WHERE snap = 0),
member AS (
  SELECT s.*, 'B' AS st FROM scoped s WHERE snap = 0
  UNION ALL SELECT s.*, 'A' FROM scoped s WHERE snap = 1
  UNION ALL SELECT s.*, 'M' FROM scoped s, cut WHERE s.snap = 1 AND s.idkey <= cut.c),
o_states AS (SELECT st, objtyp AS object_type, count(*) AS value FROM member GROUP BY st, objtyp),
o_lab AS (SELECT s.*, t.objtypstr AS object_type_str, t.lngstr AS language
  FROM o_states s JOIN objtypstr t ON t.objtyp = s.object_type)
SELECT 1 AS id, st AS type, object_type, CAST(value AS BIGINT) AS value, object_type_str, language
FROM o_lab WHERE st IN ('B')
