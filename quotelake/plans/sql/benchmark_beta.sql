-- Correlation and beta of daily returns against the benchmark asset in the same currency.
WITH closes AS (
    SELECT asset_id, vs_currency, day, close FROM (
        SELECT asset_id, lower(vs_currency) AS vs_currency, CAST(price_date AS DATE) AS day,
               price AS close,
               row_number() OVER (PARTITION BY asset_id, lower(vs_currency), price_date
                                  ORDER BY observed_ms DESC, price DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
), r AS (
    SELECT asset_id, vs_currency, day,
           close / lag(close) OVER w - 1 AS r,
           day - lag(day) OVER w AS gap, lag(close) OVER w AS prev
    FROM closes WINDOW w AS (PARTITION BY asset_id, vs_currency ORDER BY day)
), ok AS (SELECT * FROM r WHERE gap = 1 AND prev <> 0),
pairs AS (
    SELECT a.asset_id, a.vs_currency, a.r AS ra, b.r AS rb
    FROM ok a JOIN ok b ON b.vs_currency = a.vs_currency AND b.day = a.day
    WHERE b.asset_id = 'veltacoin' AND a.asset_id <> 'veltacoin'
), agg AS (
    SELECT asset_id, vs_currency, count(*) AS n_days, covar_samp(ra, rb) AS cov,
           var_samp(ra) AS va, var_samp(rb) AS vb
    FROM pairs GROUP BY asset_id, vs_currency
)
SELECT asset_id, vs_currency, n_days,
       CASE WHEN va > 0 AND vb > 0 THEN cov / sqrt(va * vb) END AS correlation,
       CASE WHEN vb > 0 THEN cov / vb END AS beta
FROM agg WHERE n_days >= 30
