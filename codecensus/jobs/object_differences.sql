-- Object types changed (X, x), new (N, n) or removed (D) between snapshot 0 (B), snapshot 1 (A) and snapshot 1 up to the largest snapshot-0 id (M).
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.snap, k.objtyp FROM code_keys k
  WHERE EXISTS (SELECT 1 FROM objpro p WHERE p.snap = k.snap AND p.idobj = k.idkey)),
cut AS (SELECT max(idkey) AS c FROM code_keys WHERE snap = 0),
member AS (
  SELECT s.*, 'B' AS st FROM scoped s WHERE snap = 0
  UNION ALL SELECT s.*, 'A' FROM scoped s WHERE snap = 1
  UNION ALL SELECT s.*, 'M' FROM scoped s, cut WHERE s.snap = 1 AND s.idkey <= cut.c),
states AS (SELECT st, objtyp AS object_type, count(*) AS value FROM member GROUP BY st, objtyp),
lab AS (SELECT s.*, t.objtypstr AS object_type_str, t.lngstr AS language
            FROM states s JOIN objtypstr t ON t.objtyp = s.object_type),
a AS (SELECT * FROM lab WHERE st = 'A'),
b AS (SELECT * FROM lab WHERE st = 'B'),
m AS (SELECT * FROM lab WHERE st = 'M')
SELECT 'X' AS type, a.object_type, CAST(a.value - b.value AS BIGINT) AS value, a.object_type_str, a.language
FROM a JOIN b ON a.object_type = b.object_type WHERE a.value <> b.value
UNION ALL
SELECT 'x' AS type, a.object_type, CAST(a.value - m.value AS BIGINT) AS value, a.object_type_str, a.language
FROM a JOIN m ON a.object_type = m.object_type WHERE a.value <> m.value
UNION ALL
SELECT 'N' AS type, a.object_type, CAST(a.value AS BIGINT) AS value, a.object_type_str, a.language
FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.object_type = a.object_type)
UNION ALL
SELECT 'n' AS type, m.object_type, CAST(m.value AS BIGINT) AS value, m.object_type_str, m.language
FROM m WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.object_type = m.object_type)
UNION ALL
SELECT 'D' AS type, b.object_type, CAST(-b.value AS BIGINT) AS value, b.object_type_str, b.language
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.object_type = b.object_type)
