-- join_campaign_account: campaign-month sums of the monthly campaign fact with campaign and
-- account names; the account is reached through the campaign, ids stay the fact's.
WITH
fact AS (
WITH
stamped AS (
    SELECT *, epoch_us(_time_extracted) AS _us FROM insights_campaign_month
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
    SELECT *, CAST(date_start AS DATE) AS date, account_id AS _scope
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
    campaign_id AS campaign_id,
    date AS date,
    md5(to_json([CAST(campaign_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR)])) AS _row_id,
    account_id AS account_id,
    account_name AS account_name,
    campaign_name AS campaign_name,
    CASE WHEN regexp_full_match(clicks, '[+-]?[0-9]+') THEN TRY_CAST(clicks AS BIGINT) END AS clicks,
    CASE WHEN regexp_full_match(impressions, '[+-]?[0-9]+') THEN TRY_CAST(impressions AS BIGINT) END AS impressions,
    CASE WHEN regexp_full_match(spend, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(spend AS DOUBLE) END AS spend,
    CASE WHEN regexp_full_match(reach, '[+-]?[0-9]+') THEN TRY_CAST(reach AS BIGINT) END AS reach,
    CASE WHEN regexp_full_match(frequency, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(frequency AS DOUBLE) END AS frequency,
    run_id AS run_id,
    now() AS _loaded_at
FROM kept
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
    SELECT date, campaign_id, account_id, sum(spend) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(reach) AS BIGINT) AS reach,
        sum(frequency) AS frequency, CAST(0 AS DOUBLE) AS conversions
    FROM fact GROUP BY date, campaign_id, account_id
)
SELECT s.*, c.name AS campaign_name, ac.name AS account_name
FROM stats s
LEFT JOIN campaigns c ON CAST(s.campaign_id AS VARCHAR) = CAST(c.id AS VARCHAR)
LEFT JOIN accounts ac ON CAST(c.account_id AS VARCHAR) = CAST(ac.account_id AS VARCHAR)
