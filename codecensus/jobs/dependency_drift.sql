-- Project dependencies that only one of the two snapshots has.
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
names AS (SELECT snap, idkey, keynam FROM code_keys),
named AS (
  SELECT edges.*, one.keynam AS pronam, other.keynam AS prodepnam
  FROM edges
  JOIN names one ON (one.snap, one.idkey) = (edges.snap, edges.idpro)
  JOIN names other ON (other.snap, other.idkey) = (edges.snap, edges.idprodep))
SELECT idpro, idprodep, if(min(snap) = 1, 'added', 'removed') AS change,
       any_value(pronam) AS pronam, any_value(prodepnam) AS prodepnam
FROM named
GROUP BY idpro, idprodep
HAVING count(*) = 1
