-- Days of the year before 2026-07-01 that tracked pairs lack, and the request that covers them.
WITH pairs AS (
    SELECT DISTINCT lower(regexp_replace(asset_id, '^\s+|\s+$', '', 'g')) AS asset_id,
           lower(vs_currency) AS vs_currency
    FROM watchlist
    WHERE added_at <= '2026-07-01T00:00:00Z'::TIMESTAMPTZ
      AND (removed_at IS NULL OR removed_at > '2026-07-01T00:00:00Z'::TIMESTAMPTZ)
), present AS (
    SELECT DISTINCT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day
    FROM price_history WHERE price IS NOT NULL
), missing AS (
    SELECT p.asset_id, p.vs_currency, d.day::DATE AS day
    FROM pairs p CROSS JOIN generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY) d(day)
    ANTI JOIN present h ON h.asset_id = p.asset_id AND h.vs_currency = p.vs_currency AND h.day = d.day::DATE
)
SELECT asset_id, vs_currency, min(day) AS first_missing, max(day) AS last_missing,
       count(*) AS n_missing,
       CASE WHEN DATE '2026-07-01' - min(day) <= 1 THEN 1 WHEN DATE '2026-07-01' - min(day) <= 7 THEN 7
            WHEN DATE '2026-07-01' - min(day) <= 30 THEN 30 WHEN DATE '2026-07-01' - min(day) <= 90 THEN 90
            ELSE 365 END AS request_days
FROM missing GROUP BY asset_id, vs_currency
