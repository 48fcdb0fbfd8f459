-- Exponentially weighted (lambda 0.94) volatility of close-to-close returns, by recursion.
WITH RECURSIVE closes AS (
    SELECT asset_id, vs_currency, day, close FROM (
        SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
               price AS close,
               row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                                  ORDER BY observed_ms DESC, price DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
), prev AS (
    SELECT *, last_value(CASE WHEN close <> 0 THEN close END IGNORE NULLS) OVER (
                  PARTITION BY asset_id, vs_currency ORDER BY day
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_close
    FROM closes
), rets AS (
    SELECT asset_id, vs_currency, day, (close / prev_close - 1) * 100 AS r,
           row_number() OVER (PARTITION BY asset_id, vs_currency ORDER BY day) AS j
    FROM prev WHERE prev_close IS NOT NULL
), ew AS (
    SELECT asset_id, vs_currency, day, r, j, r * r AS v FROM rets WHERE j = 1
    UNION ALL
    SELECT n.asset_id, n.vs_currency, n.day, n.r, n.j, 0.94 * ew.v + 0.06 * n.r * n.r
    FROM ew JOIN rets n ON n.asset_id = ew.asset_id AND n.vs_currency = ew.vs_currency
                        AND n.j = ew.j + 1
)
SELECT asset_id, vs_currency, day, r AS return_pct, sqrt(v) AS ewma_vol_pct FROM ew
