-- Run 1 after before and after captures: B, A and M censuses of every family, then X, x, N, n and D rows of objects and properties and X, x, N, n rows of links.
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
  FROM o_states s JOIN objtypstr t ON t.objtyp = s.object_type),
o_a AS (SELECT * FROM o_lab WHERE st = 'A'),
o_b AS (SELECT * FROM o_lab WHERE st = 'B'),
o_m AS (SELECT * FROM o_lab WHERE st = 'M'),
s_props AS (SELECT DISTINCT * FROM objdsc),
s_states AS (
  SELECT m.st, m.objtyp AS object_type, d.inftyp AS prop_type, d.infsubtyp AS prop_sub_type,
         count(*) AS value
  FROM s_props d JOIN member m ON m.idkey = d.idobj AND m.snap = d.snap
  GROUP BY 1, 2, 3, 4),
s_lab AS (SELECT s.*, t.objtypstr AS object_type_str, r.dsc AS prop_type_str, t.lngstr AS language
  FROM s_states s JOIN objtypstr t ON t.objtyp = s.object_type
  JOIN objdscref r ON r.inftyp = s.prop_type AND r.infsubtyp = s.prop_sub_type),
s_a AS (SELECT * FROM s_lab WHERE st = 'A'),
s_b AS (SELECT * FROM s_lab WHERE st = 'B'),
s_m AS (SELECT * FROM s_lab WHERE st = 'M'),
n_props AS (SELECT DISTINCT * FROM objinf),
n_states AS (
  SELECT m.st, m.objtyp AS object_type, d.inftyp AS prop_type, d.infsubtyp AS prop_sub_type,
         count(*) AS value,
         CASE WHEN sum(CAST(d.infval AS HUGEINT)) BETWEEN -2147483648 AND 2147483647
              THEN sum(CAST(d.infval AS HUGEINT)) ELSE 0 END AS total
  FROM n_props d JOIN member m ON m.idkey = d.idobj AND m.snap = d.snap
  WHERE NOT ((d.inftyp = 3 AND d.infsubtyp = 0) OR (d.inftyp = 4 AND d.infsubtyp = 0))
  GROUP BY 1, 2, 3, 4),
n_lab AS (SELECT s.*, t.objtypstr AS object_type_str, r.dsc AS prop_type_str, t.lngstr AS language
  FROM n_states s JOIN objtypstr t ON t.objtyp = s.object_type
  JOIN objdscref r ON r.inftyp = s.prop_type AND r.infsubtyp = s.prop_sub_type),
n_a AS (SELECT * FROM n_lab WHERE st = 'A'),
n_b AS (SELECT * FROM n_lab WHERE st = 'B'),
n_m AS (SELECT * FROM n_lab WHERE st = 'M'),
l_links AS (SELECT DISTINCT * FROM acc WHERE accknd = 0 AND prop = 0),
l_states AS (
  SELECT c.st, c.objtyp AS caller_type, l.acctyplo AS link_type_lo, l.acctyphi AS link_type_hi,
         e.objtyp AS called_type, count(*) AS value
  FROM l_links l
  JOIN member c ON c.idkey = l.idclr AND c.snap = l.snap
  JOIN member e ON e.idkey = l.idcle AND e.snap = l.snap AND e.st = c.st
  GROUP BY ALL),
l_lab AS (SELECT s.*, t1.objtypstr AS caller_type_str,
    (SELECT coalesce(staticdesc, 'xxx') FROM csv_linktype k
      WHERE k.acctyplo = s.link_type_lo AND k.acctyphi = s.link_type_hi) AS link_type_str,
    t2.objtypstr AS called_type_str, t1.lngstr AS language
  FROM l_states s JOIN objtypstr t1 ON t1.objtyp = s.caller_type JOIN objtypstr t2 ON t2.objtyp = s.called_type),
l_a AS (SELECT * FROM l_lab WHERE st = 'A'),
l_b AS (SELECT * FROM l_lab WHERE st = 'B'),
l_m AS (SELECT * FROM l_lab WHERE st = 'M'),
d_links AS (SELECT DISTINCT * FROM acc WHERE accknd = 0 AND prop > 0),
d_states AS (
  SELECT c.st, c.objtyp AS caller_type, l.acctyplo AS link_type_lo, l.acctyphi AS link_type_hi,
         e.objtyp AS called_type,
         CASE WHEN l.prop = 1 THEN 'I' ELSE 'E' END AS link_status, l.prop AS raw_code, count(*) AS value
  FROM d_links l
  JOIN member c ON c.idkey = l.idclr AND c.snap = l.snap
  JOIN member e ON e.idkey = l.idcle AND e.snap = l.snap AND e.st = c.st
  GROUP BY ALL),
d_lab AS (SELECT s.*, t1.objtypstr AS caller_type_str,
    (SELECT coalesce(staticdesc, 'xxx') FROM csv_linktype k
      WHERE k.acctyplo = s.link_type_lo AND k.acctyphi = s.link_type_hi) AS link_type_str,
    t2.objtypstr AS called_type_str, t1.lngstr AS language
  FROM d_states s JOIN objtypstr t1 ON t1.objtyp = s.caller_type JOIN objtypstr t2 ON t2.objtyp = s.called_type),
d_a AS (SELECT * FROM d_lab WHERE st = 'A'),
d_b AS (SELECT * FROM d_lab WHERE st = 'B'),
d_m AS (SELECT * FROM d_lab WHERE st = 'M')
SELECT 1 AS id, 'object' AS census, r.st AS type, r.object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM o_lab r WHERE r.st IN ('B', 'A', 'M')
UNION ALL
SELECT 1 AS id, 'object' AS census, 'X' AS type, a.object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value - b.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM o_a a JOIN o_b b ON a.object_type = b.object_type WHERE a.value <> b.value
UNION ALL
SELECT 1 AS id, 'object' AS census, 'x' AS type, a.object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value - m.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM o_a a JOIN o_m m ON a.object_type = m.object_type WHERE a.value <> m.value
UNION ALL
SELECT 1 AS id, 'object' AS census, 'N' AS type, a.object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM o_a a WHERE NOT EXISTS (SELECT 1 FROM o_b b WHERE b.object_type = a.object_type)
UNION ALL
SELECT 1 AS id, 'object' AS census, 'n' AS type, m.object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(m.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM o_m m WHERE NOT EXISTS (SELECT 1 FROM o_b b WHERE b.object_type = m.object_type)
UNION ALL
SELECT 1 AS id, 'object' AS census, 'D' AS type, b.object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(-b.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM o_b b WHERE NOT EXISTS (SELECT 1 FROM o_a a WHERE a.object_type = b.object_type)
UNION ALL
SELECT 1 AS id, 'string_property' AS census, r.st AS type, r.object_type, r.prop_type, r.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM s_lab r WHERE r.st IN ('B', 'A', 'M')
UNION ALL
SELECT 1 AS id, 'string_property' AS census, 'X' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value - b.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM s_a a JOIN s_b b ON a.object_type = b.object_type AND a.prop_type = b.prop_type AND a.prop_sub_type = b.prop_sub_type WHERE a.value <> b.value
UNION ALL
SELECT 1 AS id, 'string_property' AS census, 'x' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value - m.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM s_a a JOIN s_m m ON a.object_type = m.object_type AND a.prop_type = m.prop_type AND a.prop_sub_type = m.prop_sub_type WHERE a.value <> m.value
UNION ALL
SELECT 1 AS id, 'string_property' AS census, 'N' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM s_a a WHERE NOT EXISTS (SELECT 1 FROM s_b b WHERE b.object_type = a.object_type AND b.prop_type = a.prop_type AND b.prop_sub_type = a.prop_sub_type)
UNION ALL
SELECT 1 AS id, 'string_property' AS census, 'n' AS type, m.object_type, m.prop_type, m.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(m.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM s_m m WHERE NOT EXISTS (SELECT 1 FROM s_b b WHERE b.object_type = m.object_type AND b.prop_type = m.prop_type AND b.prop_sub_type = m.prop_sub_type)
UNION ALL
SELECT 1 AS id, 'string_property' AS census, 'D' AS type, b.object_type, b.prop_type, b.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(-b.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM s_b b WHERE NOT EXISTS (SELECT 1 FROM s_a a WHERE a.object_type = b.object_type AND a.prop_type = b.prop_type AND a.prop_sub_type = b.prop_sub_type)
UNION ALL
SELECT 1 AS id, 'numeric_property' AS census, r.st AS type, r.object_type, r.prop_type, r.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(r.total AS BIGINT) AS total
FROM n_lab r WHERE r.st IN ('B', 'A', 'M')
UNION ALL
SELECT 1 AS id, 'numeric_property' AS census, 'X' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value - b.value AS BIGINT) AS value, CAST(a.total - b.total AS BIGINT) AS total
FROM n_a a JOIN n_b b ON a.object_type = b.object_type AND a.prop_type = b.prop_type AND a.prop_sub_type = b.prop_sub_type WHERE a.value <> b.value OR a.total <> b.total
UNION ALL
SELECT 1 AS id, 'numeric_property' AS census, 'x' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value - m.value AS BIGINT) AS value, CAST(a.total - m.total AS BIGINT) AS total
FROM n_a a JOIN n_m m ON a.object_type = m.object_type AND a.prop_type = m.prop_type AND a.prop_sub_type = m.prop_sub_type WHERE a.value <> m.value OR a.total <> m.total
UNION ALL
SELECT 1 AS id, 'numeric_property' AS census, 'N' AS type, a.object_type, a.prop_type, a.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value AS BIGINT) AS value, CAST(a.total AS BIGINT) AS total
FROM n_a a WHERE NOT EXISTS (SELECT 1 FROM n_b b WHERE b.object_type = a.object_type AND b.prop_type = a.prop_type AND b.prop_sub_type = a.prop_sub_type)
UNION ALL
SELECT 1 AS id, 'numeric_property' AS census, 'n' AS type, m.object_type, m.prop_type, m.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(m.value AS BIGINT) AS value, CAST(m.total AS BIGINT) AS total
FROM n_m m WHERE NOT EXISTS (SELECT 1 FROM n_b b WHERE b.object_type = m.object_type AND b.prop_type = m.prop_type AND b.prop_sub_type = m.prop_sub_type)
UNION ALL
SELECT 1 AS id, 'numeric_property' AS census, 'D' AS type, b.object_type, b.prop_type, b.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(-b.value AS BIGINT) AS value, CAST(-b.total AS BIGINT) AS total
FROM n_b b WHERE NOT EXISTS (SELECT 1 FROM n_a a WHERE a.object_type = b.object_type AND a.prop_type = b.prop_type AND a.prop_sub_type = b.prop_sub_type)
UNION ALL
SELECT 1 AS id, 'link' AS census, r.st AS type, CAST(NULL AS INTEGER) AS object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, r.caller_type, r.link_type_lo, r.link_type_hi, r.called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM l_lab r WHERE r.st IN ('B', 'A', 'M')
UNION ALL
SELECT 1 AS id, 'link' AS census, 'X' AS type, CAST(NULL AS INTEGER) AS object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, a.caller_type, a.link_type_lo, a.link_type_hi, a.called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value - b.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM l_a a JOIN l_b b ON a.caller_type = b.caller_type AND a.link_type_lo = b.link_type_lo AND a.link_type_hi = b.link_type_hi AND a.called_type = b.called_type WHERE a.value <> b.value
UNION ALL
SELECT 1 AS id, 'link' AS census, 'x' AS type, CAST(NULL AS INTEGER) AS object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, a.caller_type, a.link_type_lo, a.link_type_hi, a.called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value - m.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM l_a a JOIN l_m m ON a.caller_type = m.caller_type AND a.link_type_lo = m.link_type_lo AND a.link_type_hi = m.link_type_hi AND a.called_type = m.called_type WHERE a.value <> m.value
UNION ALL
SELECT 1 AS id, 'link' AS census, 'N' AS type, CAST(NULL AS INTEGER) AS object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, a.caller_type, a.link_type_lo, a.link_type_hi, a.called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(a.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM l_a a WHERE NOT EXISTS (SELECT 1 FROM l_b b WHERE b.caller_type = a.caller_type AND b.link_type_lo = a.link_type_lo AND b.link_type_hi = a.link_type_hi AND b.called_type = a.called_type)
UNION ALL
SELECT 1 AS id, 'link' AS census, 'n' AS type, CAST(NULL AS INTEGER) AS object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, m.caller_type, m.link_type_lo, m.link_type_hi, m.called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(m.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM l_m m WHERE NOT EXISTS (SELECT 1 FROM l_b b WHERE b.caller_type = m.caller_type AND b.link_type_lo = m.link_type_lo AND b.link_type_hi = m.link_type_hi AND b.called_type = m.called_type)
UNION ALL
SELECT 1 AS id, 'dynamic_link' AS census, r.st AS type, CAST(NULL AS INTEGER) AS object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, r.caller_type, r.link_type_lo, r.link_type_hi, r.called_type, r.link_status, 'Y' AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM d_lab r WHERE r.st IN ('B', 'A', 'M')
