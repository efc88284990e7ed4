-- Objects of snapshot 0 that depend on an object which snapshot 1 lacks or gives another type.
WITH RECURSIVE scoped AS (
  SELECT DISTINCT snap, idkey, objtyp
  FROM code_keys SEMI JOIN (SELECT snap, idobj AS idkey FROM objpro) USING (snap, idkey) WHERE snap = 0),
links AS (
  SELECT DISTINCT idclr, idcle FROM acc
  WHERE snap = 0 AND accknd = 0
    AND idclr IN (SELECT idkey FROM scoped) AND idcle IN (SELECT idkey FROM scoped)),
changed AS (
  SELECT idkey FROM scoped
  ANTI JOIN (SELECT idkey, objtyp FROM code_keys WHERE snap = 1) USING (idkey, objtyp)),
reached(idkey, hops) USING KEY (idkey) AS (
  SELECT idkey, 0 FROM changed
  UNION
  SELECT DISTINCT idclr, r.hops + 1
  FROM reached r JOIN links ON idcle = r.idkey
  WHERE idclr NOT IN (SELECT idkey FROM recurring.reached))
SELECT idkey, objtyp, hops FROM reached JOIN scoped USING (idkey)
