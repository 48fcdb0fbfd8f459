-- Market-cap weighted index per quote currency: each day's return is the
-- average of the assets' close-to-close returns over consecutive days,
-- weighted by the previous day's close-point market cap; the level compounds
-- those returns from 100 and is NULL from the first non-positive factor on.
WITH pts AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
           price AS close, market_cap AS cap,
           row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                              ORDER BY observed_ms DESC, price DESC,
                                       market_cap DESC NULLS LAST) AS rn
    FROM price_history WHERE price IS NOT NULL
), closes AS (SELECT * FROM pts WHERE rn = 1),
r AS (
    SELECT vs_currency, day, close, day - lag(day) OVER w AS gap, lag(close) OVER w AS prev,
           lag(cap) OVER w AS prev_cap
    FROM closes WINDOW w AS (PARTITION BY asset_id, vs_currency ORDER BY day)
), daily AS (
    SELECT vs_currency, day, count(*) AS n_assets,
           sum(prev_cap * (close / prev - 1)) / sum(prev_cap) AS index_return
    FROM r WHERE gap = 1 AND prev <> 0 AND prev_cap > 0
    GROUP BY vs_currency, day
)
SELECT vs_currency, day, n_assets, index_return,
       CASE WHEN bool_and(1 + index_return > 0) OVER c
            THEN 100 * exp(sum(CASE WHEN 1 + index_return > 0 THEN ln(1 + index_return) END)
                           OVER c) END AS index_level
FROM daily
WINDOW c AS (PARTITION BY vs_currency ORDER BY day
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
