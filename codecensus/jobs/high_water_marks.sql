-- Largest object id and largest link id of snapshot 1, 0 when the snapshot is empty.
SELECT 'idkey' AS name, CAST(coalesce(max(idkey), 0) AS BIGINT) AS value FROM code_keys WHERE snap = 1
UNION ALL
SELECT 'idacc', CAST(coalesce(max(idacc), 0) AS BIGINT) FROM acc WHERE snap = 1
