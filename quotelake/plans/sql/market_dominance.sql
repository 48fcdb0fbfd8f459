-- Share of the batch's total market cap, identical rows counted once.
WITH d AS (SELECT DISTINCT * FROM market_snapshots),
t AS (SELECT extracted_at, vs_currency, sum(market_cap) AS total FROM d GROUP BY extracted_at, vs_currency)
SELECT d.extracted_at, d.vs_currency, d.id, d.market_cap,
       CASE WHEN t.total <> 0 THEN d.market_cap / t.total * 100 END AS share_pct
FROM d JOIN t ON t.extracted_at = d.extracted_at AND t.vs_currency = d.vs_currency
