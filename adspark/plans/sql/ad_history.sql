-- ad_history: the newest snapshot per id of ad_snapshots, newest by updated_time; ties broken on the row hash.
WITH
prepared AS (
    SELECT *, CASE WHEN json_valid(creative) AND json_type(creative, '$.id') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(creative, '$.id') END AS creative_id FROM ad_snapshots
),
hashed AS (
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(account_id AS VARCHAR), CAST(campaign_id AS VARCHAR), CAST(adset_id AS VARCHAR), CAST(creative_id AS VARCHAR), CAST(updated_time AS VARCHAR), CAST(created_time AS VARCHAR), CAST(name AS VARCHAR), CAST(effective_status AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM prepared
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY updated_time DESC NULLS LAST, _row_id DESC) AS _rn
    FROM hashed
)
SELECT CAST(id AS BIGINT) AS id, CAST(account_id AS BIGINT) AS account_id, CAST(campaign_id AS BIGINT) AS campaign_id, CAST(adset_id AS BIGINT) AS ad_set_id, creative_id, updated_time, created_time, name, effective_status, tenant, _row_id
FROM ranked
WHERE _rn = 1
