-- Distinct history rows with their number of copies.
SELECT asset_id, price_date, price, market_cap, volume, vs_currency, observed_ms,
       count(*) AS n_copies
FROM price_history
GROUP BY asset_id, price_date, price, market_cap, volume, vs_currency, observed_ms
