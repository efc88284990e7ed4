-- Pairs of different projects of snapshot 1 that signatures or links connect, with the number of links.
--
-- needed: the class names that methods of a project take as arguments.
-- offered: the names of the classes that a project owns.
WITH methods AS (
  SELECT snap, idkey, substr(idshortnam, greatest(strpos(idshortnam, '('), 1)) AS list,
         substr(idshortnam, strpos(idshortnam, '(') + 1) AS arguments
  FROM objects SEMI JOIN code_keys USING (snap, idkey)
  WHERE objtyp = 102 AND idshortnam IS NOT NULL),
arguments AS (
  SELECT snap, idkey, unnest(string_split(left(arguments, -1), ',')) AS name
  FROM methods
  WHERE length(list) > 2 AND NOT contains(list, '99?') AND length(arguments) > 1),
owners AS (SELECT DISTINCT snap, idobj AS idkey, idpro FROM objpro WHERE prop = 0),
needed AS (
  SELECT DISTINCT snap, idpro, name
  FROM owners JOIN arguments USING (snap, idkey)
  WHERE NOT contains(name, '.')
    AND name NOT IN ('boolean', 'int', 'int[]', 'long', 'float', 'string', 'byte', 'byte[]',
                     'short', 'double', 'char', 'char[]')),
offered AS (
  SELECT DISTINCT snap, idpro AS idprodep, keynam AS name
  FROM owners JOIN code_keys USING (snap, idkey)
  WHERE objtyp = 100),
edges AS (SELECT DISTINCT snap, idpro, idprodep FROM needed JOIN offered USING (snap, name)),
linked AS (
  SELECT a.idpro, b.idpro AS idprodep, count(DISTINCT l.idacc) AS links
  FROM acc l
  JOIN owners a ON (a.snap, a.idkey) = (l.snap, l.idclr)
  JOIN owners b ON (b.snap, b.idkey) = (l.snap, l.idcle)
  WHERE l.snap = 1 AND l.accknd = 0
    AND l.idclr IN (SELECT idkey FROM code_keys WHERE snap = 1)
    AND l.idcle IN (SELECT idkey FROM code_keys WHERE snap = 1)
  GROUP BY ALL),
names AS (SELECT DISTINCT idkey, keynam FROM code_keys WHERE snap = 1)
SELECT idpro, one.keynam AS pronam, idprodep, other.keynam AS prodepnam,
       e.snap IS NOT NULL AS inferred, coalesce(links, 0) AS links
FROM (SELECT * FROM edges WHERE snap = 1) e FULL JOIN linked USING (idpro, idprodep)
JOIN names one ON one.idkey = idpro
JOIN names other ON other.idkey = idprodep
WHERE idpro <> idprodep
