-- Instants reported more than once per asset and lower-cased currency.
SELECT asset_id, lower(vs_currency) AS vs_currency, observed_ms, count(*) AS n_rows,
       count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price
FROM price_history
GROUP BY asset_id, lower(vs_currency), observed_ms
HAVING count(*) > 1
