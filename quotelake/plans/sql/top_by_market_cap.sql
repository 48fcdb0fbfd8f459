-- First page (four rows) of each batch by market cap.
SELECT extracted_at, vs_currency, CAST(rn AS INTEGER) AS rank, id, market_cap, current_price
FROM (
    SELECT *, row_number() OVER (PARTITION BY extracted_at, vs_currency
                                 ORDER BY market_cap DESC NULLS LAST, id ASC,
                                          current_price DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM market_snapshots))
WHERE rn <= 4
