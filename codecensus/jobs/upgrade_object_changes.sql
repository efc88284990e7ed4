-- Every object that the upgrade added, removed or altered, with what differs in it.
WITH scoped AS (
  SELECT DISTINCT idkey, snap, objtyp, keynam
  FROM code_keys SEMI JOIN (SELECT idobj AS idkey, snap FROM objpro) USING (idkey, snap)),
facts AS (
  SELECT 'type' AS aspect, idkey, snap, [objtyp::VARCHAR] AS fact FROM (SELECT DISTINCT idkey, snap, objtyp FROM scoped)
  UNION ALL
  SELECT 'name', idkey, snap, [keynam] FROM (SELECT DISTINCT idkey, snap, keynam FROM scoped)
  UNION ALL
  SELECT 'projects', idobj, snap, [idpro::VARCHAR, prop::VARCHAR] FROM (SELECT DISTINCT idobj, snap, idpro, prop FROM objpro)
  UNION ALL
  SELECT 'texts', idobj, snap, [inftyp::VARCHAR, infsubtyp::VARCHAR, infval] FROM (SELECT DISTINCT * FROM objdsc)
  UNION ALL
  SELECT 'numbers', idobj, snap, [inftyp::VARCHAR, infsubtyp::VARCHAR, infval::VARCHAR] FROM (SELECT DISTINCT * FROM objinf)
  UNION ALL
  SELECT 'links', idclr, snap, [idacc::VARCHAR, idcle::VARCHAR, acctyplo::VARCHAR, acctyphi::VARCHAR, accknd::VARCHAR,
                                prop::VARCHAR]
  FROM (SELECT DISTINCT * EXCLUDE (extracted_at) FROM acc)),
listed AS (
  SELECT idkey, aspect, coalesce(list_sort(list(fact) FILTER (snap = 0)), []) IS DISTINCT FROM
                        coalesce(list_sort(list(fact) FILTER (snap = 1)), []) AS differs
  FROM facts
  GROUP BY idkey, aspect),
flags AS (
  SELECT idkey, bool_or(differs AND aspect = 'type') AS type_differs, bool_or(differs AND aspect = 'name') AS name_differs,
         bool_or(differs AND aspect = 'projects') AS projects_differ, bool_or(differs AND aspect = 'texts') AS texts_differ,
         bool_or(differs AND aspect = 'numbers') AS numbers_differ, bool_or(differs AND aspect = 'links') AS links_differ,
         bool_or(differs) AS any_differs
  FROM listed
  GROUP BY idkey),
presence AS (SELECT idkey, bool_or(snap = 0) AS was, bool_or(snap = 1) AS still FROM scoped GROUP BY idkey)
SELECT idkey, CASE WHEN was AND still THEN 'altered' WHEN still THEN 'added' ELSE 'removed' END AS change,
       CASE WHEN was AND still THEN type_differs END AS type_differs,
       CASE WHEN was AND still THEN name_differs END AS name_differs,
       CASE WHEN was AND still THEN projects_differ END AS projects_differ,
       CASE WHEN was AND still THEN texts_differ END AS texts_differ,
       CASE WHEN was AND still THEN numbers_differ END AS numbers_differ,
       CASE WHEN was AND still THEN links_differ END AS links_differ
FROM presence JOIN flags USING (idkey)
WHERE NOT (was AND still) OR any_differs
