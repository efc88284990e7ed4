-- Members that each census group gained and lost; equal members of both snapshots pair off one to one.
WITH scoped AS (
  SELECT DISTINCT snap, idkey, objtyp
  FROM code_keys SEMI JOIN (SELECT snap, idobj AS idkey FROM objpro) USING (snap, idkey)),
labelled AS (SELECT scoped.* FROM scoped SEMI JOIN objtypstr USING (objtyp)),
strings AS (SELECT DISTINCT * FROM objdsc SEMI JOIN objdscref USING (inftyp, infsubtyp)),
numbers AS (
  SELECT DISTINCT * FROM objinf SEMI JOIN objdscref USING (inftyp, infsubtyp)
  WHERE (inftyp, infsubtyp) NOT IN ((3, 0), (4, 0))),
links AS (SELECT DISTINCT * FROM acc WHERE accknd = 0 AND prop = 0),
members AS (
  SELECT 'object' AS census, snap, objtyp AS object_type, NULL::INTEGER AS prop_type, NULL::INTEGER AS prop_sub_type,
         NULL::INTEGER AS caller_type, NULL::INTEGER AS link_type_lo, NULL::INTEGER AS link_type_hi,
         NULL::INTEGER AS called_type, idkey AS id, NULL::VARCHAR AS content
  FROM labelled
  UNION ALL
  SELECT 'string_property', snap, objtyp, inftyp, infsubtyp, NULL, NULL, NULL, NULL, idkey, infval
  FROM strings JOIN labelled USING (snap) WHERE idobj = idkey
  UNION ALL
  SELECT 'numeric_property', snap, objtyp, inftyp, infsubtyp, NULL, NULL, NULL, NULL, idkey, infval::VARCHAR
  FROM numbers JOIN labelled USING (snap) WHERE idobj = idkey
  UNION ALL
  SELECT 'link', snap, NULL, NULL, NULL, a.objtyp, acctyplo, acctyphi, b.objtyp, idacc, NULL
  FROM links JOIN labelled a USING (snap) JOIN labelled b USING (snap) WHERE idclr = a.idkey AND idcle = b.idkey),
changes AS (
  SELECT * EXCLUDE (snap), count(*) FILTER (snap = 1) - count(*) FILTER (snap = 0) AS change
  FROM members
  GROUP BY ALL)
SELECT * EXCLUDE (id, content, change), sum(greatest(change, 0)) AS gained, sum(greatest(-change, 0)) AS lost
FROM changes
WHERE change <> 0
GROUP BY ALL
