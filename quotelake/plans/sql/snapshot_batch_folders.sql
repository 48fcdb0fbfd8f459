-- Day folder, batch label and row count of each valid markets payload.
WITH p AS (
    SELECT DISTINCT ON (payload_id) * FROM payloads WHERE endpoint = 'markets'
), v AS (
    SELECT *, json_valid(body) AS ok FROM p
)
SELECT payload_id, vs_currency,
       strftime(timezone('UTC', fetched_at), 'year=%Y/month=%m/day=%d') AS folder,
       strftime(timezone('UTC', fetched_at), '%Y%m%dT%H%M%S') AS batch_label,
       CAST(json_array_length(body) AS BIGINT) AS n_rows
FROM v
WHERE ok AND json_type(body) = 'ARRAY'
  AND NOT list_contains(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                       lambda x: json_type(x) = 'OBJECT'), false)
