-- Currency units per US dollar implied by the benchmark asset's daily closes.
WITH closes AS (
    SELECT asset_id, vs_currency, day, close FROM (
        SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
               price AS close,
               row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                                  ORDER BY observed_ms DESC, price DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
)
SELECT c.day, c.vs_currency, c.close / u.close AS rate
FROM closes c JOIN closes u ON u.day = c.day AND u.asset_id = c.asset_id AND u.vs_currency = 'usd'
WHERE c.asset_id = 'veltacoin' AND c.vs_currency <> 'usd' AND u.close <> 0
