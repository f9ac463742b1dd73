-- County codes by clean state and county name.
-- uses: state_crosswalk, county_crosswalk
SELECT upper(regexp_replace(state_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS state_key,
       upper(regexp_replace(county_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
           AS county_key,
       fips_state_code AS fips_state, fips_county_2007 AS fips_county,
       fips_state_county_2007 AS fips_state_county_5digit
FROM county_crosswalk
LEFT JOIN state_crosswalk USING (govs_state_code, fips_state_code)
