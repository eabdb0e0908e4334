-- ad_set_history: the newest snapshot per id of adset_snapshots, newest by updated_time; ties broken on the row hash.
WITH
hashed AS (
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(name AS VARCHAR), CAST(account_id AS VARCHAR), CAST(updated_time AS VARCHAR), CAST(campaign_id AS VARCHAR), CAST(created_time AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM adset_snapshots
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY updated_time DESC NULLS LAST, _row_id DESC) AS _rn
    FROM hashed
)
SELECT CAST(id AS BIGINT) AS id, name, CAST(account_id AS BIGINT) AS account_id, updated_time, CAST(campaign_id AS BIGINT) AS campaign_id, created_time, tenant, _row_id
FROM ranked
WHERE _rn = 1
