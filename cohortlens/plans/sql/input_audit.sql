-- Rows, columns and nulls per column of both typed inputs.
WITH t_buyers AS (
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
t_listings AS (
  SELECT
    listing_id,
    client_ref,
    CASE WHEN sale_price IS NULL OR sale_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL
         ELSE CAST(trim(replace(replace(sale_price, '$', ''), ',', '')) AS DOUBLE) END AS sale_price,
    CASE WHEN isnan(floor_area_sqft) THEN NULL ELSE floor_area_sqft END AS floor_area_sqft,
    property_type,
    sale_date,
    recorded_at,
    listing_note
  FROM listings
)
  SELECT 'buyers' AS table_name, 'client_id' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(client_id) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'client_type' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(client_type) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'gender' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(gender) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'country' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(country) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'region' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(region) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'date_of_birth' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(date_of_birth) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'acquisition_purpose' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(acquisition_purpose) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'loan_applied' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(loan_applied) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'referral_channel' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(referral_channel) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'satisfaction_score' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(satisfaction_score) AS null_count FROM t_buyers
UNION ALL
  SELECT 'buyers' AS table_name, 'registered_at' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) - count(registered_at) AS null_count FROM t_buyers
UNION ALL
  SELECT 'listings' AS table_name, 'listing_id' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(listing_id) AS null_count FROM t_listings
UNION ALL
  SELECT 'listings' AS table_name, 'client_ref' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(client_ref) AS null_count FROM t_listings
UNION ALL
  SELECT 'listings' AS table_name, 'sale_price' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(sale_price) AS null_count FROM t_listings
UNION ALL
  SELECT 'listings' AS table_name, 'floor_area_sqft' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(floor_area_sqft) AS null_count FROM t_listings
UNION ALL
  SELECT 'listings' AS table_name, 'property_type' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(property_type) AS null_count FROM t_listings
UNION ALL
  SELECT 'listings' AS table_name, 'sale_date' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(sale_date) AS null_count FROM t_listings
UNION ALL
  SELECT 'listings' AS table_name, 'recorded_at' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(recorded_at) AS null_count FROM t_listings
UNION ALL
  SELECT 'listings' AS table_name, 'listing_note' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(listing_note) AS null_count FROM t_listings
