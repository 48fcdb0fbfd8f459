-- One descriptive row per asset id.
WITH s AS (SELECT *, CAST(extracted_at AS TIMESTAMPTZ) AS ts FROM market_snapshots),
latest AS (
    SELECT id, symbol, name FROM (
        SELECT id, symbol, name,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC, source_file DESC, name DESC,
                                  symbol DESC) AS rn
        FROM s) WHERE rn = 1
), agg AS (
    SELECT id, min(ts) AS first_seen, max(ts) AS last_seen,
           count(DISTINCT lower(vs_currency)) AS n_currencies, count(*) AS n_rows
    FROM s GROUP BY id
)
SELECT agg.id, latest.symbol, latest.name, first_seen, last_seen, n_currencies, n_rows
FROM agg JOIN latest ON latest.id = agg.id
