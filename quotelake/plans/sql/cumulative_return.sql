-- Growth since the first non-NULL price of each series, at every row.
WITH r AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, price_date, observed_ms, price,
           market_cap, volume
    FROM price_history
), base AS (
    SELECT asset_id, vs_currency, price AS base_price FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_id, vs_currency
                                     ORDER BY price_date, observed_ms, price NULLS FIRST,
                                              market_cap NULLS FIRST, volume NULLS FIRST) AS rn
        FROM r WHERE price IS NOT NULL) WHERE rn = 1
)
SELECT r.asset_id, r.vs_currency, CAST(r.price_date AS DATE) AS price_date, r.observed_ms, r.price,
       b.base_price,
       CASE WHEN b.base_price <> 0 THEN (r.price / b.base_price - 1) * 100 END AS cum_return_pct
FROM r LEFT JOIN base b ON b.asset_id = r.asset_id AND b.vs_currency = r.vs_currency
