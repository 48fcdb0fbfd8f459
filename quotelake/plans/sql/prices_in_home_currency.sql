-- Daily closes in brl, at the latest rate that veltacoin's closes had implied by then.
WITH closes AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
           arg_max(price, (observed_ms, price)) AS close
    FROM price_history WHERE price IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT c.vs_currency, c.day AS rate_day, h.close / c.close AS rate
    FROM closes c JOIN closes h ON h.day = c.day AND h.asset_id = c.asset_id AND h.vs_currency = 'brl'
    WHERE c.asset_id = 'veltacoin' AND c.close <> 0 AND h.close <> 0 AND c.vs_currency <> 'brl'
    UNION ALL
    SELECT DISTINCT 'brl', day, 1.0 FROM closes
)
SELECT c.asset_id, c.vs_currency, c.day, c.close, r.rate, r.rate_day, c.close * r.rate AS close_home
FROM closes c ASOF LEFT JOIN rates r ON r.vs_currency = c.vs_currency AND r.rate_day <= c.day
