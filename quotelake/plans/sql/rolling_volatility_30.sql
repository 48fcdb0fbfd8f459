-- Trailing 30-row sample deviation of returns at every point.
WITH staged AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS price_date,
           observed_ms,
           CAST(CAST(price AS VARCHAR) AS DECIMAL(38,9)) AS price,
           CAST(CAST(market_cap AS VARCHAR) AS DECIMAL(38,9)) AS market_cap,
           CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,9)) AS volume
    FROM price_history
), lagged AS (
    SELECT *, lag(price) OVER w AS prev_price, row_number() OVER w AS rn
    FROM staged
    WINDOW w AS (PARTITION BY asset_id, vs_currency
                 ORDER BY price_date, observed_ms, price NULLS FIRST,
                          market_cap NULLS FIRST, volume NULLS FIRST)
), units AS (
    SELECT *, CAST(price * 1000000000 AS HUGEINT) AS pu,
           CAST(prev_price * 1000000000 AS HUGEINT) AS qu
    FROM lagged
), rets AS (
    SELECT asset_id, vs_currency, price_date, observed_ms, price, market_cap, volume, prev_price,
           rn,
           CASE WHEN qu <> 0 THEN
               CAST(sign(pu - qu) * sign(qu)
                    * ((2 * abs(pu - qu) * 1000000000 + abs(qu)) // (2 * abs(qu))) * 100
                    AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9))
           END AS return_pct
    FROM units
)
SELECT asset_id, vs_currency, price_date, observed_ms, return_pct,
       CAST(count(return_pct) OVER w AS INTEGER) AS n_returns,
       stddev_samp(CAST(return_pct AS DOUBLE)) OVER w AS vol_30
FROM rets
-- One row order for both windows: rows tied on the order keys keep the
-- places the return computation gave them.
WINDOW w AS (PARTITION BY asset_id, vs_currency ORDER BY rn
             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
