-- The day's last extraction per asset, lower-cased currency and UTC day.
WITH s AS (
    SELECT *, CAST(extracted_at AS TIMESTAMPTZ) AS ts, lower(vs_currency) AS ccy,
           CAST(timezone('UTC', CAST(extracted_at AS TIMESTAMPTZ)) AS DATE) AS snapshot_date
    FROM market_snapshots
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, ccy, snapshot_date
                                 ORDER BY ts DESC, source_file DESC, current_price DESC NULLS LAST,
                                          market_cap DESC NULLS LAST,
                                          total_volume DESC NULLS LAST) AS rn,
           count(DISTINCT ts) OVER (PARTITION BY id, ccy, snapshot_date) AS n_batches
    FROM s
)
SELECT id, ccy AS vs_currency, snapshot_date, ts AS extracted_at, current_price, market_cap,
       total_volume, n_batches
FROM ranked WHERE rn = 1
