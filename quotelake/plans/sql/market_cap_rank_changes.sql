-- Day-over-day market-cap rank movement per asset and lower-cased currency,
-- from the day's last extraction; climbing the ranking is a positive change.
WITH s AS (
    SELECT *, CAST(extracted_at AS TIMESTAMPTZ) AS ts, lower(vs_currency) AS ccy,
           CAST(timezone('UTC', CAST(extracted_at AS TIMESTAMPTZ)) AS DATE) AS snapshot_date
    FROM market_snapshots
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, ccy, snapshot_date
                                 ORDER BY ts DESC, source_file DESC, current_price DESC NULLS LAST,
                                          market_cap DESC NULLS LAST,
                                          total_volume DESC NULLS LAST,
                                          market_cap_rank DESC NULLS LAST) AS rn
    FROM s
), daily AS (
    SELECT id, ccy AS vs_currency, snapshot_date, market_cap_rank FROM ranked WHERE rn = 1
)
SELECT id, vs_currency, snapshot_date, market_cap_rank,
       lag(market_cap_rank) OVER w AS previous_rank,
       lag(market_cap_rank) OVER w - market_cap_rank AS rank_change,
       CAST(snapshot_date - lag(snapshot_date) OVER w AS INTEGER) AS days_since_previous
FROM daily
WINDOW w AS (PARTITION BY id, vs_currency ORDER BY snapshot_date)
