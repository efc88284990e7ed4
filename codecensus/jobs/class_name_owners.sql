-- Java class names of snapshot 1 with each project owning a class of that name.
SELECT DISTINCT k.keynam AS class_name, o.idpro
FROM code_keys k
JOIN objpro o ON o.snap = 1 AND o.prop = 0 AND o.idobj = k.idkey
WHERE k.snap = 1 AND k.objtyp = 100 AND k.keynam IS NOT NULL
