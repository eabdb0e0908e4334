-- region_conversion_summary: summed conversion counts and values per region and conversion type,
-- over the region_report_conversions and region_report_conversion_values facts.
WITH
counts AS (
    WITH
    stamped AS (
        SELECT *, epoch_us(_time_extracted) AS _us FROM insights_region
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
    ),
    pieces AS (
        SELECT *, unnest(string_split(conversions, ',')) AS _p FROM kept
    ),
    pairs AS (
        SELECT * EXCLUDE (_p), split_part(_p, ':', 1) AS conversion_type, CASE WHEN regexp_full_match(split_part(_p, ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part(_p, ':', 2) AS BIGINT) END AS conversion_count
        FROM pieces
    )
    SELECT
        ad_id AS ad_id,
        date AS date,
        account_id AS account_id,
        conversion_type AS conversion_type,
        conversion_count AS conversion_count,
        region AS region,
        tenant AS tenant,
        md5(to_json([CAST(ad_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR), CAST(region AS VARCHAR), CAST(conversion_type AS VARCHAR)])) AS _row_id,
        _time_extracted AS _synced
    FROM pairs
),
vals AS (
    WITH
    stamped AS (
        SELECT *, epoch_us(_time_extracted) AS _us FROM insights_region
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
    ),
    pieces AS (
        SELECT *, unnest(string_split(conversion_values, ',')) AS _p FROM kept
    ),
    pairs AS (
        SELECT * EXCLUDE (_p), split_part(_p, ':', 1) AS conversion_type, CASE WHEN regexp_full_match(split_part(_p, ':', 2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(split_part(_p, ':', 2) AS DOUBLE) END AS conversion_value
        FROM pieces
    )
    SELECT
        ad_id AS ad_id,
        date AS date,
        account_id AS account_id,
        conversion_type AS conversion_type,
        conversion_value AS conversion_value,
        region AS region,
        tenant AS tenant,
        md5(to_json([CAST(ad_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR), CAST(region AS VARCHAR), CAST(conversion_type AS VARCHAR)])) AS _row_id,
        _time_extracted AS _synced
    FROM pairs
),
stacked AS (
    SELECT region, conversion_type, conversion_count AS n, CAST(NULL AS DOUBLE) AS v FROM counts
    UNION ALL
    SELECT region, conversion_type, CAST(NULL AS BIGINT) AS n, conversion_value AS v FROM vals
),
sums AS (
    SELECT region, conversion_type, CAST(sum(n) AS BIGINT) AS conversions, sum(v) AS conversion_value
    FROM stacked GROUP BY region, conversion_type
)
SELECT region, conversion_type, conversions, conversion_value,
    CASE WHEN conversions <> 0 THEN conversion_value / conversions END AS value_per_conversion
FROM sums
