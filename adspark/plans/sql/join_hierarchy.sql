-- join_hierarchy: ad-day stats of the ad fact with the ad, ad set, campaign and account names,
-- joined by ids compared as text; each parent id comes from the joined entity.
WITH
fact AS (
WITH
stamped AS (
    SELECT *, epoch_us(_time_extracted) AS _us FROM insights_ad
),
gapped AS (
    SELECT *,
        CASE WHEN lag(_us) OVER (ORDER BY _us) IS NULL
              OR _us - lag(_us) OVER (ORDER BY _us) >= 121000000 THEN 1 ELSE 0 END AS _start
    FROM stamped
),
runs AS (
    SELECT * EXCLUDE (_start),
        CAST(sum(_start) OVER (ORDER BY _us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_id
    FROM gapped
),
typed AS (
    SELECT *, CAST(date_start AS DATE) AS date, CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END AS _scope
    FROM runs
),
bounds AS (
    SELECT run_id, min(date) AS lo, max(date) AS hi FROM typed GROUP BY run_id
),
scope AS (
    SELECT DISTINCT t.run_id, t._scope, b.lo, b.hi
    FROM typed t JOIN bounds b USING (run_id)
    WHERE t._scope IS NOT NULL
),
kept AS (
    SELECT * FROM typed t
    WHERE NOT EXISTS (
        SELECT 1 FROM scope s
        WHERE s._scope = t._scope AND s.run_id > t.run_id AND t.date BETWEEN s.lo AND s.hi
    )
)
SELECT
    ad_id AS ad_id,
    date AS date,
    md5(to_json([CAST(ad_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR)])) AS _row_id,
    CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END AS account_id,
    CASE WHEN regexp_full_match(clicks, '[+-]?[0-9]+') THEN TRY_CAST(clicks AS BIGINT) END AS clicks,
    CASE WHEN regexp_full_match(impressions, '[+-]?[0-9]+') THEN TRY_CAST(impressions AS BIGINT) END AS impressions,
    CASE WHEN regexp_full_match(spend, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(spend AS DOUBLE) END AS spend,
    run_id AS run_id,
    now() AS _loaded_at
FROM kept
),
ads AS (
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
),
adsets AS (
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
),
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
),
accounts AS (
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
),
stats AS (
    SELECT ad_id, date, sum(spend) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(impressions) AS BIGINT) AS impressions
    FROM fact GROUP BY ad_id, date
)
SELECT s.ad_id, s.date, s.cost, s.clicks, s.impressions, CAST(0 AS BIGINT) AS reach,
    CAST(0 AS DOUBLE) AS frequency, CAST(0 AS DOUBLE) AS conversions,
    a.name AS ad_name, a.creative_id, CAST(st.id AS VARCHAR) AS ad_set_id, st.name AS ad_set_name,
    CAST(c.id AS VARCHAR) AS campaign_id, c.name AS campaign_name, ac.account_id, ac.name AS account_name
FROM stats s
LEFT JOIN ads a ON s.ad_id = CAST(a.id AS VARCHAR)
LEFT JOIN adsets st ON CAST(a.ad_set_id AS VARCHAR) = CAST(st.id AS VARCHAR)
LEFT JOIN campaigns c ON CAST(st.campaign_id AS VARCHAR) = CAST(c.id AS VARCHAR)
LEFT JOIN accounts ac ON CAST(c.account_id AS VARCHAR) = CAST(ac.account_id AS VARCHAR)
