-- Distinct ordinary links of snapshot 1 whose caller and callee are both scoped.
WITH scoped AS (
  SELECT DISTINCT k.idkey, k.objtyp FROM code_keys k
  WHERE k.snap = 1 AND EXISTS (SELECT 1 FROM objpro p WHERE p.snap = 1 AND p.idobj = k.idkey)),
links AS (SELECT DISTINCT idacc, idclr, idcle, acctyplo, acctyphi, accknd, prop, extracted_at
          FROM acc WHERE snap = 1 AND accknd = 0)
SELECT l.idacc, c.objtyp AS caller_type, l.acctyplo AS link_type_lo, l.acctyphi AS link_type_hi,
       e.objtyp AS called_type, l.prop
FROM links l JOIN scoped c ON c.idkey = l.idclr JOIN scoped e ON e.idkey = l.idcle
