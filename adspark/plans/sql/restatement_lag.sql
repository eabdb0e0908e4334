-- restatement_lag: each account's date as the ad fact stands after every load that deletes or inserts rows of it.
-- The state after a load is every earlier row that no batch up to that load has covered since.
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
typed AS (
    SELECT CAST(date_start AS DATE) AS date, _us,
        CAST(sum(_start) OVER (ORDER BY _us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_id,
        CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END AS account_id,
        CASE WHEN regexp_full_match(clicks, '[+-]?[0-9]+') THEN TRY_CAST(clicks AS BIGINT) END AS clicks,
        CASE WHEN regexp_full_match(impressions, '[+-]?[0-9]+') THEN TRY_CAST(impressions AS BIGINT) END AS impressions,
        CASE WHEN regexp_full_match(spend, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(spend AS DOUBLE) END AS spend,
        list_sum(list_transform(
            list_filter(CASE WHEN json_valid(actions) AND json_type(actions) = 'ARRAY' THEN json_extract(actions, '$[*]') END,
                lambda e: json_extract_string(e, '$.action_type') = 'purchase'
                    AND regexp_full_match(json_extract_string(e, '$.value'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
            lambda e: CAST(json_extract_string(e, '$.value') AS DOUBLE))) AS purchases
    FROM gapped
),
bounds AS (
    SELECT run_id, min(date) AS lo, max(date) AS hi, min(_us) AS first_us FROM typed GROUP BY run_id
),
scope AS (
    SELECT DISTINCT t.run_id, t.account_id, b.lo, b.hi FROM typed t JOIN bounds b USING (run_id) WHERE t.account_id IS NOT NULL
),
landed AS (
    SELECT run_id, account_id, date, sum(spend) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(purchases) AS purchases
    FROM typed GROUP BY ALL
),
ended AS (
    SELECT l.*, (SELECT min(s.run_id) FROM scope s WHERE s.account_id = l.account_id AND s.run_id > l.run_id AND l.date BETWEEN s.lo AND s.hi) AS gone
    FROM landed l
),
changes AS (
    SELECT run_id, account_id, date FROM ended UNION SELECT gone, account_id, date FROM ended WHERE gone IS NOT NULL
),
states AS (
    SELECT c.date, c.account_id, c.run_id, sum(e.spend) AS spend, CAST(sum(e.clicks) AS BIGINT) AS clicks,
        CAST(sum(e.impressions) AS BIGINT) AS impressions, sum(e.purchases) AS purchases
    FROM changes c LEFT JOIN ended e ON e.account_id IS NOT DISTINCT FROM c.account_id AND e.date = c.date
        AND e.run_id <= c.run_id AND (e.gone IS NULL OR e.gone > c.run_id)
    GROUP BY ALL
)
SELECT s.date, s.account_id, s.run_id, date_diff('day', s.date, CAST(make_timestamp(b.first_us) AS DATE)) AS age_days,
    s.spend, s.clicks, s.impressions, s.purchases,
    s.spend / nullif(last_value(s.spend) OVER w, 0) AS spend_share, s.purchases / nullif(last_value(s.purchases) OVER w, 0) AS purchase_share
FROM states s JOIN bounds b USING (run_id)
WINDOW w AS (PARTITION BY s.account_id, s.date ORDER BY s.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
