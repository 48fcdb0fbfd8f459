-- Annualised mean return, volatility and their ratio per series, from simple
-- returns between closes on consecutive calendar days, 365 periods a year.
WITH closes AS (
    SELECT asset_id, vs_currency, day, close FROM (
        SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
               price AS close,
               row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                                  ORDER BY observed_ms DESC, price DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
), r AS (
    SELECT asset_id, vs_currency,
           close / lag(close) OVER w - 1 AS r,
           day - lag(day) OVER w AS gap, lag(close) OVER w AS prev
    FROM closes WINDOW w AS (PARTITION BY asset_id, vs_currency ORDER BY day)
), agg AS (
    SELECT asset_id, vs_currency, count(*) AS n_days, avg(r) AS mean_daily_return,
           stddev_samp(r) AS daily_volatility
    FROM r WHERE gap = 1 AND prev <> 0
    GROUP BY asset_id, vs_currency
)
SELECT asset_id, vs_currency, n_days, mean_daily_return, daily_volatility,
       mean_daily_return * 365 AS annual_return,
       daily_volatility * sqrt(365.0) AS annual_volatility,
       CASE WHEN daily_volatility > 0
            THEN (mean_daily_return * 365) / (daily_volatility * sqrt(365.0)) END AS sharpe_ratio
FROM agg
