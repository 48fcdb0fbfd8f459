-- Dense daily closes carried over missing days.
WITH closes AS (
    SELECT asset_id, vs_currency, day, close FROM (
        SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
               price AS close,
               row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                                  ORDER BY observed_ms DESC, price DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
), n AS (
    SELECT *, lead(day) OVER (PARTITION BY asset_id, vs_currency ORDER BY day) AS next_day
    FROM closes
), e AS (
    SELECT asset_id, vs_currency, day AS from_day, close,
           unnest(generate_series(day, coalesce(next_day - 1, day), INTERVAL 1 DAY)) AS d
    FROM n
)
SELECT asset_id, vs_currency, CAST(d AS DATE) AS day, close, CAST(d AS DATE) > from_day AS filled,
       CAST(CAST(d AS DATE) - from_day AS INTEGER) AS days_stale
FROM e
