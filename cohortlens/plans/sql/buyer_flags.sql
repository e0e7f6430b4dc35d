-- The four 0/1 buyer traits.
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
flags AS (
  SELECT client_id,
         CASE WHEN acquisition_purpose = 'Investment' THEN 1 ELSE 0 END AS purpose_enc,
         CASE WHEN loan_applied = 'Yes' THEN 1 ELSE 0 END AS loan_enc,
         CASE WHEN client_type = 'Company' THEN 1 ELSE 0 END AS corp_enc,
         CASE WHEN country IN ('USA', 'UK', 'Germany', 'France', 'Australia', 'Canada',
                               'Belgium', 'Denmark') THEN 1 ELSE 0 END AS high_income_country
  FROM tb
)
SELECT CAST(client_id AS VARCHAR) AS client_id, CAST(purpose_enc AS INTEGER) AS purpose_enc,
       CAST(loan_enc AS INTEGER) AS loan_enc, CAST(corp_enc AS INTEGER) AS corp_enc,
       CAST(high_income_country AS INTEGER) AS high_income_country
FROM flags
