-- Figures of the before censuses that change once the rows extracted after 2026-03-03 00:00 UTC count too.
WITH sides AS (SELECT * FROM (VALUES ('old', TIMESTAMPTZ '2026-03-03 00:00:00+00'), ('new', NULL)) AS s(side, until)),
keys AS (
  SELECT DISTINCT side, idkey, objtyp FROM code_keys, sides
  WHERE snap = 0 AND (until IS NULL OR extracted_at <= until)),
owned AS (SELECT side, idobj AS idkey FROM objpro, sides WHERE snap = 0 AND (until IS NULL OR extracted_at <= until)),
scoped AS (SELECT * FROM keys SEMI JOIN owned USING (side, idkey) SEMI JOIN objtypstr USING (objtyp)),
texts AS (
  SELECT side, d.* FROM (SELECT DISTINCT * FROM objdsc WHERE snap = 0) d, sides
  WHERE until IS NULL OR extracted_at <= until),
numbers AS (
  SELECT side, d.* FROM (SELECT DISTINCT * FROM objinf WHERE snap = 0) d, sides
  WHERE (until IS NULL OR extracted_at <= until) AND (inftyp, infsubtyp) NOT IN ((3, 0), (4, 0))),
links AS (
  SELECT DISTINCT side, idacc, idclr, idcle, acctyplo, acctyphi FROM acc, sides
  WHERE snap = 0 AND accknd = 0 AND prop = 0 AND (until IS NULL OR extracted_at <= until)),
figures AS (
  SELECT side, 'object' AS census, objtyp AS object_type, NULL::INTEGER AS prop_type, NULL::INTEGER AS prop_sub_type,
         NULL::INTEGER AS caller_type, NULL::INTEGER AS link_type_lo, NULL::INTEGER AS link_type_hi,
         NULL::INTEGER AS called_type, count(*) AS value, NULL::HUGEINT AS total
  FROM scoped
  GROUP BY ALL
  UNION ALL
  SELECT side, 'string_property', objtyp, inftyp, infsubtyp, NULL, NULL, NULL, NULL, count(*), NULL
  FROM texts SEMI JOIN objdscref USING (inftyp, infsubtyp) JOIN scoped USING (side)
  WHERE idobj = idkey
  GROUP BY ALL
  UNION ALL
  SELECT side, 'numeric_property', objtyp, inftyp, infsubtyp, NULL, NULL, NULL, NULL, count(*),
         CASE WHEN sum(infval::HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN sum(infval::HUGEINT) ELSE 0 END
  FROM numbers SEMI JOIN objdscref USING (inftyp, infsubtyp) JOIN scoped USING (side)
  WHERE idobj = idkey
  GROUP BY ALL
  UNION ALL
  SELECT side, 'link', NULL, NULL, NULL, a.objtyp, acctyplo, acctyphi, b.objtyp, count(*), NULL
  FROM links JOIN scoped a USING (side) JOIN scoped b USING (side)
  WHERE idclr = a.idkey AND idcle = b.idkey
  GROUP BY ALL),
compared AS (
  SELECT * EXCLUDE (side, value, total), coalesce(sum(value) FILTER (side = 'old'), 0)::BIGINT AS old_value,
         coalesce(sum(value) FILTER (side = 'new'), 0)::BIGINT AS new_value,
         coalesce(sum(total) FILTER (side = 'old'), 0)::BIGINT AS old_total,
         coalesce(sum(total) FILTER (side = 'new'), 0)::BIGINT AS new_total
  FROM figures
  GROUP BY ALL)
SELECT * REPLACE (CASE WHEN census = 'numeric_property' THEN old_total END AS old_total,
                  CASE WHEN census = 'numeric_property' THEN new_total END AS new_total)
FROM compared
WHERE old_value <> new_value OR old_total <> new_total
