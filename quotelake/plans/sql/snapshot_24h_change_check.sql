-- Reported 24-hour change against the history price 24 hours before each kept snapshot.
WITH s AS (
    SELECT id, lower(vs_currency) AS ccy, current_price,
           price_change_percentage_24h AS reported_pct,
           CAST(timezone('UTC', CAST(extracted_at AS TIMESTAMPTZ)) AS DATE) AS snapshot_date,
           epoch_us(CAST(extracted_at AS TIMESTAMPTZ)) // 1000 - 86400000 AS target,
           row_number() OVER (PARTITION BY id, lower(vs_currency),
                                  CAST(timezone('UTC', CAST(extracted_at AS TIMESTAMPTZ)) AS DATE)
                              ORDER BY CAST(extracted_at AS TIMESTAMPTZ) DESC, source_file DESC,
                                       current_price DESC NULLS LAST, market_cap DESC NULLS LAST,
                                       total_volume DESC NULLS LAST,
                                       price_change_percentage_24h DESC NULLS LAST) AS rn
    FROM market_snapshots
), k AS (SELECT * FROM s WHERE rn = 1),
cand AS (
    SELECT k.id, k.ccy, k.snapshot_date, h.observed_ms, h.price,
           row_number() OVER (PARTITION BY k.id, k.ccy, k.snapshot_date
                              ORDER BY h.observed_ms DESC, h.price DESC) AS rn2
    FROM k JOIN price_history h
      ON h.asset_id = k.id AND lower(h.vs_currency) = k.ccy AND h.price IS NOT NULL
     AND h.observed_ms <= k.target AND h.observed_ms >= k.target - 21600000
), best AS (SELECT * FROM cand WHERE rn2 = 1)
SELECT k.id, k.ccy AS vs_currency, k.snapshot_date, b.observed_ms AS past_ms, b.price AS past_price,
       k.reported_pct,
       CASE WHEN b.price <> 0 THEN (k.current_price / b.price - 1) * 100 END AS computed_pct,
       CASE WHEN b.price <> 0 THEN (k.current_price / b.price - 1) * 100 END - k.reported_pct AS diff_pct
FROM k LEFT JOIN best b ON b.id = k.id AND b.ccy = k.ccy AND b.snapshot_date = k.snapshot_date
