-- Tracked pairs active at 2026-07-01T00:00:00Z, flagged when no data knows the id.
WITH w AS (
    SELECT lower(regexp_replace(asset_id, '^\s+|\s+$', '', 'g')) AS asset_id,
           lower(vs_currency) AS vs_currency, added_at
    FROM watchlist
    WHERE added_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
      AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')
), known AS (
    SELECT asset_id FROM price_history UNION SELECT id FROM market_snapshots
)
SELECT asset_id, vs_currency, count(*) AS n_entries, min(added_at) AS first_added,
       asset_id IN (SELECT asset_id FROM known WHERE asset_id IS NOT NULL) AS known
FROM w GROUP BY asset_id, vs_currency
