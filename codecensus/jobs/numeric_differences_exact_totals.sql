-- As numeric_property_differences with exact sums.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.snap, k.objtyp FROM code_keys k
  WHERE EXISTS (SELECT 1 FROM objpro p WHERE p.snap = k.snap AND p.idobj = k.idkey)),
cut AS (SELECT max(idkey) AS c FROM code_keys WHERE snap = 0),
member AS (
  SELECT s.*, 'B' AS st FROM scoped s WHERE snap = 0
  UNION ALL SELECT s.*, 'A' FROM scoped s WHERE snap = 1
  UNION ALL SELECT s.*, 'M' FROM scoped s, cut WHERE s.snap = 1 AND s.idkey <= cut.c),
props AS (SELECT DISTINCT * FROM objinf),
states AS (
  SELECT m.st, m.objtyp AS object_type, d.inftyp AS prop_type, d.infsubtyp AS prop_sub_type,
         count(*) AS value,
         sum(CAST(d.infval AS HUGEINT)) AS total
  FROM props d JOIN member m ON m.idkey = d.idobj AND m.snap = d.snap
  WHERE NOT ((d.inftyp = 3 AND d.infsubtyp = 0) OR (d.inftyp = 4 AND d.infsubtyp = 0))
  GROUP BY 1, 2, 3, 4),
lab AS (SELECT s.*, t.objtypstr AS object_type_str, r.dsc AS prop_type_str, t.lngstr AS language
            FROM states s JOIN objtypstr t ON t.objtyp = s.object_type
            JOIN objdscref r ON r.inftyp = s.prop_type AND r.infsubtyp = s.prop_sub_type),
a AS (SELECT * FROM lab WHERE st = 'A'),
b AS (SELECT * FROM lab WHERE st = 'B'),
m AS (SELECT * FROM lab WHERE st = 'M')
SELECT 'X' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(a.value - b.value AS BIGINT) AS value, CAST(a.total - b.total AS BIGINT) AS total, a.object_type_str, a.prop_type_str, a.language
FROM a JOIN b ON a.object_type = b.object_type AND a.prop_type = b.prop_type AND a.prop_sub_type = b.prop_sub_type WHERE a.value <> b.value OR a.total <> b.total
UNION ALL
SELECT 'x' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(a.value - m.value AS BIGINT) AS value, CAST(a.total - m.total AS BIGINT) AS total, a.object_type_str, a.prop_type_str, a.language
FROM a JOIN m ON a.object_type = m.object_type AND a.prop_type = m.prop_type AND a.prop_sub_type = m.prop_sub_type WHERE a.value <> m.value OR a.total <> m.total
UNION ALL
SELECT 'N' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(a.value AS BIGINT) AS value, CAST(a.total AS BIGINT) AS total, a.object_type_str, a.prop_type_str, a.language
FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.object_type = a.object_type AND b.prop_type = a.prop_type AND b.prop_sub_type = a.prop_sub_type)
UNION ALL
SELECT 'n' AS type, m.object_type, m.prop_type, m.prop_sub_type, CAST(m.value AS BIGINT) AS value, CAST(m.total AS BIGINT) AS total, m.object_type_str, m.prop_type_str, m.language
FROM m WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.object_type = m.object_type AND b.prop_type = m.prop_type AND b.prop_sub_type = m.prop_sub_type)
UNION ALL
SELECT 'D' AS type, b.object_type, b.prop_type, b.prop_sub_type, CAST(-b.value AS BIGINT) AS value, CAST(-b.total AS BIGINT) AS total, b.object_type_str, b.prop_type_str, b.language
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.object_type = b.object_type AND a.prop_type = b.prop_type AND a.prop_sub_type = b.prop_sub_type)
