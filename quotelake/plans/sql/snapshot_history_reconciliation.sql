-- Kept daily snapshot price against the history close of the same day.
WITH closes AS (
    SELECT asset_id, vs_currency, day, close FROM (
        SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
               price AS close,
               row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                                  ORDER BY observed_ms DESC, price DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
), s AS (
    SELECT id, lower(vs_currency) AS ccy, current_price,
           CAST(timezone('UTC', CAST(extracted_at AS TIMESTAMPTZ)) AS DATE) AS day,
           row_number() OVER (PARTITION BY id, lower(vs_currency),
                                  CAST(timezone('UTC', CAST(extracted_at AS TIMESTAMPTZ)) AS DATE)
                              ORDER BY CAST(extracted_at AS TIMESTAMPTZ) DESC, source_file DESC,
                                       current_price DESC NULLS LAST) AS rn
    FROM market_snapshots
)
SELECT s.id AS asset_id, s.ccy AS vs_currency, s.day, s.current_price AS snapshot_price,
       c.close AS history_price,
       CASE WHEN c.close <> 0 THEN (s.current_price - c.close) / c.close END AS rel_diff
FROM s JOIN closes c ON c.asset_id = s.id AND c.vs_currency = s.ccy AND c.day = s.day
WHERE s.rn = 1 AND s.current_price IS NOT NULL
