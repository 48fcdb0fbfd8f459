-- Landed rows whose day folder disagrees with the UTC day of their stamp.
WITH s AS (
    SELECT source_file, extracted_at, id, vs_currency,
           CASE WHEN regexp_matches(source_file, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})(/|$)')
                THEN try_strptime(
                    regexp_extract(source_file, 'year=([0-9]{4})', 1) || '-' ||
                    regexp_extract(source_file, 'month=([0-9]{2})', 1) || '-' ||
                    regexp_extract(source_file, 'day=([0-9]{2})', 1), '%Y-%m-%d')::DATE
           END AS folder_date,
           CAST(timezone('UTC', CAST(extracted_at AS TIMESTAMPTZ)) AS DATE) AS stamp_date
    FROM market_snapshots
)
SELECT * FROM s WHERE folder_date IS DISTINCT FROM stamp_date OR folder_date IS NULL
