-- landing_quality: landed values that the facts turn into NULL and list items that give no row, per feed and column.
WITH
landed AS (
    SELECT 'insights_account_platform' AS table_name, NULL AS breakdown, column_name, value, _time_extracted
    FROM insights_account_platform UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, reach, frequency, actions))
    UNION ALL SELECT 'insights_account_platform_month' AS table_name, NULL AS breakdown, column_name, value, _time_extracted
    FROM insights_account_platform_month UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, reach, frequency, actions))
    UNION ALL SELECT 'insights_account_platform_week' AS table_name, NULL AS breakdown, column_name, value, _time_extracted
    FROM insights_account_platform_week UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, reach, frequency, actions))
    UNION ALL SELECT 'insights_ad' AS table_name, NULL AS breakdown, column_name, value, _time_extracted
    FROM insights_ad UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, actions, action_values, conversions, conversion_values))
    UNION ALL SELECT 'insights_breakdown' AS table_name, breakdown AS breakdown, column_name, value, _time_extracted
    FROM insights_breakdown UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, actions, action_values, conversions, conversion_values))
    UNION ALL SELECT 'insights_breakdown_month' AS table_name, breakdown AS breakdown, column_name, value, _time_extracted
    FROM insights_breakdown_month UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, actions))
    UNION ALL SELECT 'insights_campaign_month' AS table_name, NULL AS breakdown, column_name, value, _time_extracted
    FROM insights_campaign_month UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, reach, frequency, actions, action_values))
    UNION ALL SELECT 'insights_device' AS table_name, NULL AS breakdown, column_name, value, _time_extracted
    FROM insights_device UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, actions, action_values, conversions, conversion_values))
    UNION ALL SELECT 'insights_region' AS table_name, NULL AS breakdown, column_name, value, _time_extracted
    FROM insights_region UNPIVOT INCLUDE NULLS (value FOR column_name IN (clicks, impressions, spend, actions, action_values, conversions, conversion_values))
),
kinds AS (
    SELECT *, CASE WHEN table_name = 'insights_region' AND column_name LIKE 'conversion%' THEN 'pairs'
        WHEN column_name IN ('clicks', 'impressions', 'reach') THEN 'integer'
        WHEN column_name IN ('spend', 'frequency') THEN 'double' ELSE 'json' END AS kind
    FROM landed
),
items AS (
    SELECT *, CASE WHEN kind = 'pairs' THEN string_split(value, ',')
        WHEN kind = 'json' AND json_valid(value) AND json_type(value) = 'ARRAY' THEN CAST(json_extract(value, '$[*]') AS VARCHAR[]) END AS items
    FROM kinds
),
judged AS (
    SELECT *, value IS NOT NULL AND CASE kind
            WHEN 'integer' THEN NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS BIGINT) IS NULL
            WHEN 'double' THEN NOT regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST(value AS DOUBLE) IS NULL
            ELSE items IS NULL END AS rejected,
        coalesce(len(list_filter(items, lambda e: CASE
            WHEN kind = 'json' THEN json_type(e) <> 'OBJECT' OR json_extract_string(e, '$.action_type') IS NULL
            WHEN column_name = 'conversions' THEN NOT regexp_full_match(split_part(e, ':', 2), '[+-]?[0-9]+') OR TRY_CAST(split_part(e, ':', 2) AS BIGINT) IS NULL
            ELSE NOT regexp_full_match(split_part(e, ':', 2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') END)), 0) AS lost
    FROM items
)
SELECT table_name, CAST(breakdown AS VARCHAR) AS breakdown, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (rejected) AS rejected_count,
    CASE WHEN any_value(kind) IN ('pairs', 'json') THEN CAST(sum(coalesce(len(items), 0)) AS BIGINT) END AS item_count,
    CASE WHEN any_value(kind) IN ('pairs', 'json') THEN CAST(sum(lost) AS BIGINT) END AS lost_count,
    max(_time_extracted) FILTER (rejected OR lost > 0) AS last_loss
FROM judged GROUP BY table_name, breakdown, column_name
