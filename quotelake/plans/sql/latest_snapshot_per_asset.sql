-- Most recent snapshot per asset and lower-cased currency.
SELECT id, vs_currency, extracted_at, current_price, market_cap, total_volume,
       price_change_percentage_24h
FROM (
    SELECT id, lower(vs_currency) AS vs_currency, CAST(extracted_at AS TIMESTAMPTZ) AS extracted_at,
           current_price, market_cap, total_volume, price_change_percentage_24h,
           row_number() OVER (PARTITION BY id, lower(vs_currency)
                              ORDER BY CAST(extracted_at AS TIMESTAMPTZ) DESC, source_file DESC,
                                       current_price DESC NULLS LAST, market_cap DESC NULLS LAST,
                                       total_volume DESC NULLS LAST,
                                       price_change_percentage_24h DESC NULLS LAST) AS rn
    FROM market_snapshots)
WHERE rn = 1
