-- Region and referral-channel levels; all but the first sorted level become features.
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
levels AS (
  SELECT DISTINCT 'region' AS source, region AS level, 'reg_' AS prefix FROM tb WHERE region IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'referral_channel', referral_channel, 'ch_' FROM tb WHERE referral_channel IS NOT NULL
)
SELECT source, level,
       CAST(row_number() OVER (PARTITION BY source ORDER BY level) - 1 AS INTEGER) AS position,
       row_number() OVER (PARTITION BY source ORDER BY level) > 1 AS kept,
       prefix || level AS feature
FROM levels
