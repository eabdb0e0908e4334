-- account_history: the newest snapshot per id of account_snapshots, newest by _time_extracted; ties broken on the row hash.
WITH
hashed AS (
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(account_id AS VARCHAR), CAST(created_time AS VARCHAR), CAST(name AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM account_snapshots
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _time_extracted DESC NULLS LAST, _row_id DESC) AS _rn
    FROM hashed
)
SELECT id, CAST(account_id AS BIGINT) AS account_id, created_time, name, tenant, _row_id
FROM ranked
WHERE _rn = 1
