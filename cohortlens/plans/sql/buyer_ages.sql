-- Age in whole years at 2024-01-01; unknown ages take the median, then 18..90.
WITH src AS (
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
dob AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
        THEN try_strptime(s, '%d-%m-%Y')
      WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN coalesce(try_strptime(s, '%m/%d/%Y'), try_strptime(s, '%d/%m/%Y'))
      WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        THEN try_strptime(s, '%Y-%m-%d')
    END AS ts
  FROM (SELECT *, trim(date_of_birth, ' ' || chr(9) || chr(10) || chr(13)) AS s FROM src)
),
parsed AS (
  SELECT * EXCLUDE (s, ts),
         CASE WHEN year(ts) >= 1 THEN CAST(ts AS DATE) END AS dob_parsed
  FROM dob
),
aged AS (
  SELECT *, CAST(floor(date_diff('day', dob_parsed, DATE '2024-01-01') / 365) AS DOUBLE) AS age_raw
  FROM parsed
),
med AS (SELECT median(age_raw) AS median_age FROM aged)
SELECT client_id, dob_parsed, age_raw,
       greatest(18.0, least(90.0, coalesce(age_raw, median_age))) AS age
FROM aged, med
