-- Distinct numeric property rows of snapshot 1 except kinds (3,0) and (4,0).
SELECT idobj, inftyp, infsubtyp, infval
FROM (SELECT DISTINCT * FROM objinf WHERE snap = 1) r
WHERE NOT ((inftyp = 3 AND infsubtyp = 0) OR (inftyp = 4 AND infsubtyp = 0))
