-- Missing calendar days between consecutive present days of each series.
WITH d AS (
    SELECT DISTINCT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day
    FROM price_history
), n AS (
    SELECT *, lead(day) OVER (PARTITION BY asset_id, vs_currency ORDER BY day) AS next_day FROM d
)
SELECT asset_id, vs_currency, day + 1 AS gap_start, next_day - 1 AS gap_end,
       CAST(next_day - day - 1 AS INTEGER) AS missing_days
FROM n WHERE next_day - day > 1
