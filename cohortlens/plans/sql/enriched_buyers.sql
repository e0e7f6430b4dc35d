-- Every buyer row with its transaction rollup; buyers without one get zero counts.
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
typed AS (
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
),
rollup AS (
  SELECT client_ref AS client_id,
         count(listing_id) AS num_properties,
         avg(sale_price) AS avg_sale_price,
         coalesce(sum(sale_price), 0.0) AS total_investment,
         avg(floor_area_sqft) AS avg_sqft
  FROM typed WHERE client_ref IS NOT NULL
  GROUP BY client_ref
),
enriched AS (
  SELECT tb.*,
         coalesce(r.num_properties, 0) AS num_properties,
         r.avg_sale_price,
         coalesce(r.total_investment, 0.0) AS total_investment,
         r.avg_sqft
  FROM tb LEFT JOIN rollup r ON tb.client_id = r.client_id
)
SELECT * FROM enriched
