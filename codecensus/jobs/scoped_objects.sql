-- Objects of snapshot 1 with at least one project membership in snapshot 1.
SELECT DISTINCT k.idkey, k.objtyp
FROM code_keys k
WHERE k.snap = 1
  AND EXISTS (SELECT 1 FROM objpro p WHERE p.snap = 1 AND p.idobj = k.idkey)
