-- Tracked pairs with no priced point in the two days before 2026-07-01T00:00:00Z.
WITH w AS (
    SELECT DISTINCT lower(regexp_replace(asset_id, '^\s+|\s+$', '', 'g')) AS asset_id,
           lower(vs_currency) AS vs_currency
    FROM watchlist
    WHERE added_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
      AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')
), last AS (
    SELECT asset_id, lower(vs_currency) AS vs_currency, max(observed_ms) AS last_ms
    FROM price_history WHERE price IS NOT NULL GROUP BY asset_id, lower(vs_currency)
), j AS (
    SELECT w.asset_id, w.vs_currency, last.last_ms,
           (epoch_ms(TIMESTAMPTZ '2026-07-01 00:00:00+00') - last.last_ms) / 86400000.0 AS age_days
    FROM w LEFT JOIN last ON last.asset_id = w.asset_id AND last.vs_currency = w.vs_currency
)
SELECT * FROM j WHERE last_ms IS NULL OR age_days > 2
