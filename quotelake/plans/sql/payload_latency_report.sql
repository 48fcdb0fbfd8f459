-- Delay from fetch to first complete landing, by endpoint and UTC day of the fetch.
WITH once AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at FROM payloads
), landed AS (
    SELECT payload_id, min(landed_at) AS landed_at FROM landings GROUP BY payload_id
), delays AS (
    SELECT endpoint, CAST(fetched_at AS TIMESTAMP)::DATE AS day,
           (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay
    FROM once LEFT JOIN landed USING (payload_id)
)
SELECT endpoint, day, count(*) AS n_payloads, count(delay) AS n_landed,
       quantile_disc(delay, 0.5) AS p50_delay_s, quantile_disc(delay, 0.95) AS p95_delay_s,
       quantile_disc(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM delays GROUP BY endpoint, day
