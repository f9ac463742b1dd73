-- uses: plant_register, county_directory
WITH sites AS (
    SELECT plant_code, longitude, latitude,
           (SELECT min(fips_state_county_5digit) FROM county_directory
            WHERE state_key = upper(state) AND county_key = upper(county)) AS code
    FROM plant_register
    WHERE plant_code IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90
      AND isfinite(longitude + latitude) AND (longitude <> 0 OR latitude <> 0)
),
uncoded AS (SELECT DISTINCT plant_code, longitude, latitude FROM sites WHERE code IS NULL),
distances AS (
    SELECT u.*, d.code AS suggested_fips, d.plant_code AS donor_plant,
           floor(0.5 + 2 * 6371000 * asin(sqrt(least(1,
               sin(radians(d.latitude - u.latitude) / 2) ^ 2
               + cos(radians(d.latitude)) * cos(radians(u.latitude))
                 * sin(radians(d.longitude - u.longitude) / 2) ^ 2))))::BIGINT AS distance_m
    FROM uncoded u
    JOIN sites d ON d.code IS NOT NULL AND d.latitude BETWEEN u.latitude - 1 AND u.latitude + 1
)
SELECT *
FROM uncoded
LEFT JOIN (SELECT * FROM distances WHERE distance_m <= 50000)
    USING (plant_code, longitude, latitude)
QUALIFY row_number() OVER (PARTITION BY plant_code, longitude, latitude
                           ORDER BY distance_m, suggested_fips, donor_plant::BIGINT) = 1
