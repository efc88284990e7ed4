-- Capture of snapshot 0 under run 1 and type B: the five censuses of snapshot 0.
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
s_props AS (SELECT DISTINCT * FROM objdsc),
s_states AS (
  SELECT m.st, m.objtyp AS object_type, d.inftyp AS prop_type, d.infsubtyp AS prop_sub_type,
         count(*) AS value
  FROM s_props d JOIN member m ON m.idkey = d.idobj AND m.snap = d.snap
  GROUP BY 1, 2, 3, 4),
s_lab AS (SELECT s.*, t.objtypstr AS object_type_str, r.dsc AS prop_type_str, t.lngstr AS language
  FROM s_states s JOIN objtypstr t ON t.objtyp = s.object_type
  JOIN objdscref r ON r.inftyp = s.prop_type AND r.infsubtyp = s.prop_sub_type),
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
  FROM d_states s JOIN objtypstr t1 ON t1.objtyp = s.caller_type JOIN objtypstr t2 ON t2.objtyp = s.called_type)
SELECT 1 AS id, 'object' AS census, r.st AS type, r.object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM o_lab r WHERE r.st IN ('B')
UNION ALL
SELECT 1 AS id, 'string_property' AS census, r.st AS type, r.object_type, r.prop_type, r.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM s_lab r WHERE r.st IN ('B')
UNION ALL
SELECT 1 AS id, 'numeric_property' AS census, r.st AS type, r.object_type, r.prop_type, r.prop_sub_type, CAST(NULL AS INTEGER) AS caller_type, CAST(NULL AS INTEGER) AS link_type_lo, CAST(NULL AS INTEGER) AS link_type_hi, CAST(NULL AS INTEGER) AS called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(r.total AS BIGINT) AS total
FROM n_lab r WHERE r.st IN ('B')
UNION ALL
SELECT 1 AS id, 'link' AS census, r.st AS type, CAST(NULL AS INTEGER) AS object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, r.caller_type, r.link_type_lo, r.link_type_hi, r.called_type, CAST(NULL AS VARCHAR) AS link_status, CAST(NULL AS VARCHAR) AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM l_lab r WHERE r.st IN ('B')
UNION ALL
SELECT 1 AS id, 'dynamic_link' AS census, r.st AS type, CAST(NULL AS INTEGER) AS object_type, CAST(NULL AS INTEGER) AS prop_type, CAST(NULL AS INTEGER) AS prop_sub_type, r.caller_type, r.link_type_lo, r.link_type_hi, r.called_type, r.link_status, 'Y' AS link_rf, CAST(r.value AS BIGINT) AS value, CAST(NULL AS BIGINT) AS total
FROM d_lab r WHERE r.st IN ('B')
