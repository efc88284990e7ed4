-- Link kinds used by link or dynamic-link groups of scoped objects of snapshot 1,
-- with the kind's description or 'xxx'.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.objtyp FROM code_keys k
  WHERE k.snap = 1 AND EXISTS (SELECT 1 FROM objpro p WHERE p.snap = 1 AND p.idobj = k.idkey)),
kinds AS (
  SELECT DISTINCT l.acctyplo, l.acctyphi
  FROM acc l JOIN scoped c ON c.idkey = l.idclr JOIN scoped e ON e.idkey = l.idcle
  WHERE l.snap = 1 AND l.accknd = 0 AND l.prop >= 0)
SELECT k.acctyplo AS link_type_lo, k.acctyphi AS link_type_hi,
       coalesce(t.staticdesc, 'xxx') AS link_type_str
FROM kinds k JOIN csv_linktype t ON t.acctyplo = k.acctyplo AND t.acctyphi = k.acctyphi
