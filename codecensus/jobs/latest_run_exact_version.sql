-- The ledger holds run 1, tagged with snapshot 0's base version; it is found when
-- that version equals snapshot 1's base version exactly.
SELECT CAST(CASE WHEN b.version = a.version THEN 1 ELSE 0 END AS INTEGER) AS id
FROM (SELECT DISTINCT version FROM sys_package_version WHERE snap = 0 AND package_name = 'BASE_LOCAL') b,
     (SELECT DISTINCT version FROM sys_package_version WHERE snap = 1 AND package_name = 'BASE_LOCAL') a
