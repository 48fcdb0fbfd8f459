-- Responses that were not stored within an hour of their fetch.
WITH responses AS (
    SELECT DISTINCT payload_id, endpoint, asset_id, vs_currency, fetched_at FROM payloads
), stored AS (
    SELECT payload_id, count(*) FILTER (landed_at IS NULL) AS n_failed, min(landed_at) AS landed_at
    FROM landings GROUP BY payload_id
)
SELECT r.payload_id, r.endpoint, r.asset_id, r.vs_currency, r.fetched_at,
       coalesce(s.n_failed, 0) AS n_failed, s.landed_at
FROM responses r LEFT JOIN stored s USING (payload_id)
WHERE s.landed_at IS NULL OR s.landed_at > r.fetched_at + INTERVAL 1 HOUR
