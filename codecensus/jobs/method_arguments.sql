-- Comma-separated tokens of each selected argument list, last character cut.
WITH sigs AS (
  SELECT idkey, idshortnam,
         CASE WHEN pos = 0 THEN idshortnam ELSE substr(idshortnam, pos + 1) END AS args
  FROM (SELECT DISTINCT o.idkey, o.idshortnam, strpos(o.idshortnam, '(') AS pos
        FROM objects o
        WHERE o.snap = 1 AND o.objtyp = 102 AND o.idshortnam IS NOT NULL
          AND o.idkey IN (SELECT idkey FROM code_keys WHERE snap = 1)) m
  WHERE length(CASE WHEN pos = 0 THEN idshortnam ELSE substr(idshortnam, pos) END) > 2
    AND strpos(CASE WHEN pos = 0 THEN idshortnam ELSE substr(idshortnam, pos) END, '99?') = 0),
tokens AS (
  SELECT idkey, idshortnam, unnest(string_split(substr(args, 1, length(args) - 1), ',')) AS arg
  FROM sigs WHERE length(args) > 1)
SELECT * FROM tokens
