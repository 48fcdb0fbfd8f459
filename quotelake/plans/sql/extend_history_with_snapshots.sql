-- The day's last history point, else its last snapshot.
WITH points AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day, price, market_cap,
           volume, 'history' AS source, observed_ms AS moment
    FROM price_history WHERE price IS NOT NULL
    UNION ALL
    SELECT id, lower(vs_currency), CAST(extracted_at AS TIMESTAMPTZ)::TIMESTAMP::DATE, current_price, market_cap,
           total_volume, 'snapshot', epoch_us(CAST(extracted_at AS TIMESTAMPTZ))
    FROM market_snapshots WHERE current_price IS NOT NULL
)
SELECT asset_id, vs_currency, day, price, market_cap, volume, source FROM points
QUALIFY row_number() OVER (PARTITION BY asset_id, vs_currency, day
                           ORDER BY source, moment DESC, price DESC, market_cap DESC NULLS LAST,
                                    volume DESC NULLS LAST) = 1
