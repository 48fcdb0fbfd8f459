-- Five largest absolute moves since the previous close per day and currency.
WITH closes AS (
    SELECT asset_id, vs_currency, day, close FROM (
        SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
               price AS close,
               row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                                  ORDER BY observed_ms DESC, price DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
), m AS (
    SELECT asset_id, vs_currency, day,
           lag(close) OVER (PARTITION BY asset_id, vs_currency ORDER BY day) AS prev, close
    FROM closes
), mv AS (
    SELECT day AS price_date, vs_currency, asset_id, (close / prev - 1) * 100 AS move_pct
    FROM m WHERE prev IS NOT NULL AND prev <> 0
)
SELECT price_date, vs_currency, CAST(rn AS INTEGER) AS rank, asset_id, move_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY price_date, vs_currency
                                 ORDER BY abs(move_pct) DESC, asset_id ASC) AS rn FROM mv)
WHERE rn <= 5
