-- A year of daily-mart prices for pairs tracked (not removed) in the watchlist,
-- with the base-10 log of price; the mart is computed over whole series.
WITH staged AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS price_date,
           observed_ms,
           CAST(CAST(price AS VARCHAR) AS DECIMAL(38,9)) AS price,
           CAST(CAST(market_cap AS VARCHAR) AS DECIMAL(38,9)) AS market_cap,
           CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,9)) AS volume
    FROM price_history
), lagged AS (
    SELECT *, lag(price) OVER (PARTITION BY asset_id, vs_currency
                               ORDER BY price_date, observed_ms, price NULLS FIRST,
                                        market_cap NULLS FIRST, volume NULLS FIRST) AS prev_price
    FROM staged
), units AS (
    SELECT *, CAST(price * 1000000000 AS HUGEINT) AS pu,
           CAST(prev_price * 1000000000 AS HUGEINT) AS qu
    FROM lagged
), rets AS (
    SELECT asset_id, vs_currency, price_date, observed_ms, price, market_cap, volume, prev_price,
           CASE WHEN qu <> 0 THEN
               CAST(sign(pu - qu) * sign(qu)
                    * ((2 * abs(pu - qu) * 1000000000 + abs(qu)) // (2 * abs(qu))) * 100
                    AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9))
           END AS return_pct
    FROM units
), mart AS (
    SELECT *, sum(CAST(price * 1000000000 AS HUGEINT)) OVER w AS s, count(price) OVER w AS c
    FROM rets
    WINDOW w AS (PARTITION BY asset_id, vs_currency
                 ORDER BY price_date, observed_ms, price NULLS FIRST, market_cap NULLS FIRST,
                          volume NULLS FIRST
                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT m.asset_id, m.vs_currency, m.price_date, m.price,
       CASE WHEN m.c > 0 THEN CAST(sign(m.s) * ((2 * abs(m.s) + m.c) // (2 * m.c)) AS DECIMAL(38,0))
                              * CAST(0.000000001 AS DECIMAL(10,9)) END AS moving_avg_7,
       CASE WHEN m.price > 0 THEN log10(CAST(m.price AS DOUBLE)) END AS log_price
FROM mart m
WHERE (m.asset_id, m.vs_currency) IN (
        SELECT DISTINCT lower(regexp_replace(asset_id, '^\s+|\s+$', '', 'g')), lower(vs_currency)
        FROM watchlist WHERE removed_at IS NULL)
  AND m.price_date BETWEEN DATE '2026-06-30' - INTERVAL 365 DAY AND DATE '2026-06-30'
