-- extraction_gaps: every distinct stamp of insights_ad with the whole seconds since the previous
-- distinct stamp; a batch starts at the first stamp and wherever that gap exceeds 120 s.
WITH
stamps AS (
    SELECT DISTINCT _time_extracted FROM insights_ad WHERE _time_extracted IS NOT NULL
),
gaps AS (
    SELECT _time_extracted,
        CAST(floor((epoch_us(_time_extracted) - epoch_us(lag(_time_extracted) OVER (ORDER BY _time_extracted)))
                   / 1000000) AS BIGINT) AS gap_seconds
    FROM stamps
)
SELECT _time_extracted, gap_seconds, gap_seconds IS NULL OR gap_seconds > 120 AS starts_batch
FROM gaps
