-- report_ad_as_of: ad-day results under the entity versions that held on the day.
-- Each version is found by ranking all snapshots of an entity for each of its days.
WITH
fact AS (
    SELECT date, ad_id, sum(spend) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
    FROM @ad_report GROUP BY date, ad_id
),
ads AS (
    SELECT f.*, s.id AS _found, s.name AS ad_name, s.effective_status, s.adset_id
    FROM fact f LEFT JOIN ad_snapshots s ON s.id = f.ad_id
    QUALIFY row_number() OVER (PARTITION BY f.date, f.ad_id ORDER BY
        s.updated_time IS NULL OR s.updated_time[1:10] <= CAST(f.date AS VARCHAR) DESC,
        CASE WHEN s.updated_time[1:10] <= CAST(f.date AS VARCHAR) THEN s.updated_time END DESC NULLS LAST,
        s.updated_time, s._time_extracted DESC) = 1
),
sets AS (
    SELECT f.*, s.id AS ad_set_id, s.name AS ad_set_name, s.campaign_id AS _campaign
    FROM ads f LEFT JOIN adset_snapshots s ON s.id = f.adset_id
    QUALIFY row_number() OVER (PARTITION BY f.date, f.ad_id ORDER BY
        s.updated_time IS NULL OR s.updated_time[1:10] <= CAST(f.date AS VARCHAR) DESC,
        CASE WHEN s.updated_time[1:10] <= CAST(f.date AS VARCHAR) THEN s.updated_time END DESC NULLS LAST,
        s.updated_time, s._time_extracted DESC) = 1
),
campaigns AS (
    SELECT f.*, s.id AS campaign_id, s.name AS campaign_name, s.account_id AS _account
    FROM sets f LEFT JOIN campaign_snapshots s ON s.id = f._campaign
    QUALIFY row_number() OVER (PARTITION BY f.date, f.ad_id ORDER BY
        s.updated_time IS NULL OR s.updated_time[1:10] <= CAST(f.date AS VARCHAR) DESC,
        CASE WHEN s.updated_time[1:10] <= CAST(f.date AS VARCHAR) THEN s.updated_time END DESC NULLS LAST,
        s.updated_time, s._time_extracted DESC) = 1
)
SELECT f.date, f.ad_id, f.ad_name, f.effective_status, f.ad_set_id, f.ad_set_name, f.campaign_id, f.campaign_name,
    s.account_id, s.name AS account_name, f.cost, f.clicks, f.impressions
FROM campaigns f LEFT JOIN account_snapshots s ON s.account_id = f._account
QUALIFY row_number() OVER (PARTITION BY f.date, f.ad_id ORDER BY
    CASE WHEN CAST(s._time_extracted AS DATE) <= f.date THEN s._time_extracted END DESC NULLS LAST, s._time_extracted) = 1
