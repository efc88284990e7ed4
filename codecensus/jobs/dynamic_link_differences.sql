-- Dynamic link groups, equal visible keys summed, changed, new or removed between B, A and M.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.snap, k.objtyp FROM code_keys k
  WHERE EXISTS (SELECT 1 FROM objpro p WHERE p.snap = k.snap AND p.idobj = k.idkey)),
cut AS (SELECT max(idkey) AS c FROM code_keys WHERE snap = 0),
member AS (
  SELECT s.*, 'B' AS st FROM scoped s WHERE snap = 0
  UNION ALL SELECT s.*, 'A' FROM scoped s WHERE snap = 1
  UNION ALL SELECT s.*, 'M' FROM scoped s, cut WHERE s.snap = 1 AND s.idkey <= cut.c),
links AS (SELECT DISTINCT * FROM acc WHERE accknd = 0 AND prop > 0),
states AS (
  SELECT c.st, c.objtyp AS caller_type, l.acctyplo AS link_type_lo, l.acctyphi AS link_type_hi,
         e.objtyp AS called_type,
         CASE WHEN l.prop = 1 THEN 'I' ELSE 'E' END AS link_status, count(*) AS value
  FROM links l
  JOIN member c ON c.idkey = l.idclr AND c.snap = l.snap
  JOIN member e ON e.idkey = l.idcle AND e.snap = l.snap AND e.st = c.st
  GROUP BY ALL),
lab AS (SELECT s.*, t1.objtypstr AS caller_type_str,
              (SELECT coalesce(staticdesc, 'xxx') FROM csv_linktype k
                WHERE k.acctyplo = s.link_type_lo AND k.acctyphi = s.link_type_hi) AS link_type_str,
              t2.objtypstr AS called_type_str, t1.lngstr AS language
            FROM states s JOIN objtypstr t1 ON t1.objtyp = s.caller_type
            JOIN objtypstr t2 ON t2.objtyp = s.called_type),
summed AS (SELECT st, caller_type, link_type_lo, link_type_hi, called_type, link_status, caller_type_str, link_type_str, called_type_str, language, sum(value) AS value FROM lab GROUP BY ALL),
a AS (SELECT * FROM summed WHERE st = 'A'),
b AS (SELECT * FROM summed WHERE st = 'B'),
m AS (SELECT * FROM summed WHERE st = 'M')
SELECT 'X' AS type, a.caller_type, a.link_type_lo, a.link_type_hi, a.called_type, a.link_status, 'Y' AS link_rf, CAST(a.value - b.value AS BIGINT) AS value, a.caller_type_str, a.link_type_str, a.called_type_str, a.language
FROM a JOIN b ON a.caller_type = b.caller_type AND a.link_type_lo = b.link_type_lo AND a.link_type_hi = b.link_type_hi AND a.called_type = b.called_type AND a.link_status = b.link_status WHERE a.value <> b.value
UNION ALL
SELECT 'x' AS type, a.caller_type, a.link_type_lo, a.link_type_hi, a.called_type, a.link_status, 'Y' AS link_rf, CAST(a.value - m.value AS BIGINT) AS value, a.caller_type_str, a.link_type_str, a.called_type_str, a.language
FROM a JOIN m ON a.caller_type = m.caller_type AND a.link_type_lo = m.link_type_lo AND a.link_type_hi = m.link_type_hi AND a.called_type = m.called_type AND a.link_status = m.link_status WHERE a.value <> m.value
UNION ALL
SELECT 'N' AS type, a.caller_type, a.link_type_lo, a.link_type_hi, a.called_type, a.link_status, 'Y' AS link_rf, CAST(a.value AS BIGINT) AS value, a.caller_type_str, a.link_type_str, a.called_type_str, a.language
FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.caller_type = a.caller_type AND b.link_type_lo = a.link_type_lo AND b.link_type_hi = a.link_type_hi AND b.called_type = a.called_type AND b.link_status = a.link_status)
UNION ALL
SELECT 'n' AS type, m.caller_type, m.link_type_lo, m.link_type_hi, m.called_type, m.link_status, 'Y' AS link_rf, CAST(m.value AS BIGINT) AS value, m.caller_type_str, m.link_type_str, m.called_type_str, m.language
FROM m WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.caller_type = m.caller_type AND b.link_type_lo = m.link_type_lo AND b.link_type_hi = m.link_type_hi AND b.called_type = m.called_type AND b.link_status = m.link_status)
UNION ALL
SELECT 'D' AS type, b.caller_type, b.link_type_lo, b.link_type_hi, b.called_type, b.link_status, 'Y' AS link_rf, CAST(-b.value AS BIGINT) AS value, b.caller_type_str, b.link_type_str, b.called_type_str, b.language
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.caller_type = b.caller_type AND a.link_type_lo = b.link_type_lo AND a.link_type_hi = b.link_type_hi AND a.called_type = b.called_type AND a.link_status = b.link_status)
