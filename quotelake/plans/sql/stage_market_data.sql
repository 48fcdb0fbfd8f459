-- Typed snapshots: renamed columns, decimal measures, the stamp as an instant and its UTC day.
SELECT id AS asset_id, symbol AS ticker, name AS asset_name, vs_currency AS quote_currency,
       CAST(CAST(current_price AS VARCHAR) AS DECIMAL(38,9)) AS price,
       CAST(CAST(market_cap AS VARCHAR) AS DECIMAL(38,9)) AS market_cap,
       CAST(CAST(total_volume AS VARCHAR) AS DECIMAL(38,9)) AS volume_24h,
       CAST(CAST(price_change_percentage_24h AS VARCHAR) AS DECIMAL(38,9)) AS change_pct_24h,
       CAST(extracted_at AS TIMESTAMPTZ) AS extracted_at,
       CAST(timezone('UTC', CAST(extracted_at AS TIMESTAMPTZ)) AS DATE) AS snapshot_date
FROM market_snapshots
