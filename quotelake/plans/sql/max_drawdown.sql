-- Largest fall of the daily close from its running peak, per series.
WITH closes AS (
    SELECT asset_id, vs_currency, day, close FROM (
        SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
               price AS close,
               row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                                  ORDER BY observed_ms DESC, price DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
), p AS (
    SELECT *, max(close) OVER (PARTITION BY asset_id, vs_currency ORDER BY day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM closes
), dd AS (
    SELECT *, CASE WHEN peak <> 0 THEN close / peak - 1 END AS drawdown FROM p
), worst AS (
    SELECT asset_id, vs_currency, drawdown, day AS trough_date, peak FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_id, vs_currency
                                     ORDER BY drawdown ASC, day ASC) AS rn
        FROM dd WHERE drawdown IS NOT NULL) WHERE rn = 1
), series AS (SELECT DISTINCT asset_id, vs_currency FROM closes)
SELECT s.asset_id, s.vs_currency, w.drawdown * 100 AS max_drawdown_pct,
       (SELECT min(c.day) FROM closes c WHERE c.asset_id = w.asset_id
          AND c.vs_currency = w.vs_currency AND c.day <= w.trough_date AND c.close = w.peak) AS peak_date,
       w.trough_date
FROM series s LEFT JOIN worst w ON w.asset_id = s.asset_id AND w.vs_currency = s.vs_currency
