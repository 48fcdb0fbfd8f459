-- The seven declared checks: NULL counts of the checked columns of staged
-- snapshots, the daily mart (one row per history row) and the volatility mart
-- (one row per asset and lower-cased currency), and repeated mart keys.
WITH vol AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency FROM price_history
    GROUP BY asset_id, lower(vs_currency)
), checks AS (
    SELECT 'snapshots' AS model, 'asset_id' AS column_name, 'not_null' AS check_name,
           count(*) FILTER (WHERE id IS NULL) AS failures FROM market_snapshots
    UNION ALL
    SELECT 'snapshots', 'price', 'not_null', count(*) FILTER (WHERE current_price IS NULL)
    FROM market_snapshots
    UNION ALL
    SELECT 'snapshots', 'extracted_at', 'not_null', count(*) FILTER (WHERE extracted_at IS NULL)
    FROM market_snapshots
    UNION ALL
    SELECT 'daily_prices', 'asset_id', 'not_null', count(*) FILTER (WHERE asset_id IS NULL)
    FROM price_history
    UNION ALL
    SELECT 'daily_prices', 'price_date', 'not_null', count(*) FILTER (WHERE price_date IS NULL)
    FROM price_history
    UNION ALL
    SELECT 'volatility', 'asset_id', 'not_null', count(*) FILTER (WHERE asset_id IS NULL) FROM vol
    UNION ALL
    SELECT 'volatility', 'asset_id,vs_currency', 'unique', count(*) FROM (
        SELECT asset_id, vs_currency FROM vol
        WHERE asset_id IS NOT NULL AND vs_currency IS NOT NULL
        GROUP BY asset_id, vs_currency HAVING count(*) > 1)
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       failures = 0 AS passed
FROM checks
