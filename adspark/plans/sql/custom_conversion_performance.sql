-- custom_conversion_performance: what each custom conversion recorded, defined or not.
WITH
fired AS (
    SELECT substr(action_type, 27) AS conversion_id, sum(value) AS total_value, count(DISTINCT ad_id) AS ad_count,
        min(date) AS first_date, max(date) AS last_date
    FROM @ad_report_actions
    WHERE starts_with(action_type, 'offsite_conversion.custom.') AND length(action_type) > 26
    GROUP BY 1
),
known AS (SELECT id, name, account_id FROM @custom_conversions_history WHERE is_current)
SELECT coalesce(k.id, f.conversion_id) AS conversion_id, k.name, k.account_id, k.id IS NOT NULL AS is_defined,
    f.total_value, coalesce(f.ad_count, 0) AS ad_count, f.first_date, f.last_date
FROM known k FULL JOIN fired f ON k.id = f.conversion_id
