-- Median daily turnover, and the price move for each million traded.
WITH clean AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day, observed_ms,
           CASE WHEN isfinite(price) THEN price END AS price,
           CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap,
           CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM price_history
), points AS (
    SELECT * FROM clean WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id, vs_currency, day
                               ORDER BY observed_ms DESC, price DESC, market_cap DESC NULLS LAST,
                                        volume DESC NULLS LAST) = 1
), moves AS (
    SELECT p.*, CASE WHEN p.volume > 0 AND b.price <> 0
                     THEN abs(p.price / b.price - 1) * 100 / (p.volume / 1000000) END AS impact
    FROM points p LEFT JOIN points b
      ON b.asset_id = p.asset_id AND b.vs_currency = p.vs_currency AND b.day = p.day - 1
)
SELECT asset_id, vs_currency, count(*) AS n_days,
       median(CASE WHEN market_cap > 0 THEN volume / market_cap * 100 END) AS turnover_pct,
       count(impact) AS n_moves, avg(impact) AS impact_pct_per_million
FROM moves GROUP BY asset_id, vs_currency
