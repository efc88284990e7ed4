-- Ordinary link groups of B missing from A, negated.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.snap, k.objtyp FROM code_keys k
  WHERE EXISTS (SELECT 1 FROM objpro p WHERE p.snap = k.snap AND p.idobj = k.idkey)),
cut AS (SELECT max(idkey) AS c FROM code_keys WHERE snap = 0),
member AS (
  SELECT s.*, 'B' AS st FROM scoped s WHERE snap = 0
  UNION ALL SELECT s.*, 'A' FROM scoped s WHERE snap = 1
  UNION ALL SELECT s.*, 'M' FROM scoped s, cut WHERE s.snap = 1 AND s.idkey <= cut.c),
links AS (SELECT DISTINCT * FROM acc WHERE accknd = 0 AND prop = 0),
states AS (
  SELECT c.st, c.objtyp AS caller_type, l.acctyplo AS link_type_lo, l.acctyphi AS link_type_hi,
         e.objtyp AS called_type, count(*) AS value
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
a AS (SELECT * FROM lab WHERE st = 'A'),
b AS (SELECT * FROM lab WHERE st = 'B'),
m AS (SELECT * FROM lab WHERE st = 'M')
SELECT 'D' AS type, b.caller_type, b.link_type_lo, b.link_type_hi, b.called_type, CAST(-b.value AS BIGINT) AS value, b.caller_type_str, b.link_type_str, b.called_type_str, b.language
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.caller_type = b.caller_type AND a.link_type_lo = b.link_type_lo AND a.link_type_hi = b.link_type_hi AND a.called_type = b.called_type)
