-- Typed history: strict date, measures rounded half away from zero to nine places.
SELECT asset_id, CAST(price_date AS DATE) AS price_date,
       CAST(CAST(price AS VARCHAR) AS DECIMAL(38,9)) AS price,
       CAST(CAST(market_cap AS VARCHAR) AS DECIMAL(38,9)) AS market_cap,
       CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,9)) AS volume,
       vs_currency AS quote_currency, observed_ms
FROM price_history
