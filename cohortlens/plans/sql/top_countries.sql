-- The fifteen countries with the most buyer rows.
WITH tb AS (
  SELECT
    CASE WHEN client_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE client_id END AS client_id,
    CASE WHEN client_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE client_type END AS client_type,
    CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE gender END AS gender,
    CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE country END AS country,
    CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE region END AS region,
    CASE WHEN date_of_birth IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE date_of_birth END AS date_of_birth,
    CASE WHEN acquisition_purpose IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE acquisition_purpose END AS acquisition_purpose,
    CASE WHEN loan_applied IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE loan_applied END AS loan_applied,
    CASE WHEN referral_channel IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE referral_channel END AS referral_channel,
    satisfaction_score,
    registered_at
  FROM buyers
),
ranked AS (
  SELECT country, count(*) AS clients,
         CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank
  FROM tb WHERE country IS NOT NULL GROUP BY country
)
SELECT rank, country, clients FROM ranked WHERE rank <= 15
