-- One row per buyer reference: count, mean and total price, mean floor area.
WITH typed AS (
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
)
SELECT * FROM rollup
