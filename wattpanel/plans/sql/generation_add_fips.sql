-- uses: generation_add_location, county_directory
SELECT located.*, upper(state) AS state_clean, upper(county) AS county_clean,
       fips_state, fips_county, fips_state_county_5digit
FROM generation_add_location located
LEFT JOIN county_directory ON state_key = upper(state) AND county_key = upper(county)
