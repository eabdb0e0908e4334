-- name_taxonomy: each campaign's name split on '|' into five trimmed pieces, NULL past the end.
WITH
campaigns AS (
WITH
hashed AS (
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(name AS VARCHAR), CAST(account_id AS VARCHAR), CAST(updated_time AS VARCHAR), CAST(created_time AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM campaign_snapshots
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_time DESC NULLS LAST, _row_id DESC) AS _rn
    FROM hashed
)
SELECT id, name, account_id, updated_time, created_time, tenant, _row_id
FROM ranked
WHERE _rn = 1
)
SELECT id, name,
    regexp_replace(string_split(name, '|')[1], '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campaign_pos_1,
    regexp_replace(string_split(name, '|')[2], '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campaign_pos_2,
    regexp_replace(string_split(name, '|')[3], '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campaign_pos_3,
    regexp_replace(string_split(name, '|')[4], '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campaign_pos_4,
    regexp_replace(string_split(name, '|')[5], '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campaign_pos_5
FROM campaigns
