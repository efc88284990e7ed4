-- Largest object id of snapshot 0.
SELECT CAST(max(idkey) AS BIGINT) AS cutoff FROM code_keys WHERE snap = 0
