-- Span, days present, rows and NULL prices per asset and lower-cased currency.
SELECT asset_id, lower(vs_currency) AS vs_currency,
       min(CAST(price_date AS DATE)) AS first_date, max(CAST(price_date AS DATE)) AS last_date,
       count(DISTINCT price_date) AS n_days,
       CAST(max(CAST(price_date AS DATE)) - min(CAST(price_date AS DATE)) + 1 AS INTEGER) AS span_days,
       count(*) AS n_rows,
       count(*) FILTER (WHERE price IS NULL) AS n_null_prices,
       count(*) / count(DISTINCT price_date) AS n_points_per_day
FROM price_history
GROUP BY asset_id, lower(vs_currency)
