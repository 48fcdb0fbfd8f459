-- Open, high, low, close per asset, lower-cased currency and UTC day.
WITH r AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS price_date,
           observed_ms, price
    FROM price_history
), g AS (
    SELECT asset_id, vs_currency, price_date, count(*) AS n_points,
           max(price) AS high, min(price) AS low
    FROM r GROUP BY asset_id, vs_currency, price_date
), o AS (
    SELECT asset_id, vs_currency, price_date, price AS open FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_id, vs_currency, price_date
                                     ORDER BY observed_ms, price) AS rn
        FROM r WHERE price IS NOT NULL) WHERE rn = 1
), c AS (
    SELECT asset_id, vs_currency, price_date, price AS close, observed_ms AS close_ms FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_id, vs_currency, price_date
                                     ORDER BY observed_ms DESC, price DESC) AS rn
        FROM r WHERE price IS NOT NULL) WHERE rn = 1
)
SELECT g.asset_id, g.vs_currency, g.price_date, o.open, g.high, g.low, c.close, c.close_ms,
       g.n_points
FROM g
LEFT JOIN o ON o.asset_id = g.asset_id AND o.vs_currency = g.vs_currency AND o.price_date = g.price_date
LEFT JOIN c ON c.asset_id = g.asset_id AND c.vs_currency = g.vs_currency AND c.price_date = g.price_date
