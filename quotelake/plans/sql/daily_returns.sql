-- Percentage return against the previous row of the series, quotient rounded
-- half away from zero to nine places before the multiplication by 100.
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
)
SELECT * FROM rets
