-- The located filings of both kinds whose names equal those of no county row.
-- uses: capacity_add_location, generation_add_location, county_directory
SELECT *
FROM (SELECT 'capacity' AS dataset, facilid, utilid, year, state, county, plant_code
      FROM capacity_add_location
      UNION ALL
      SELECT 'generation', facilid, utilid, year, state, county, plant_code
      FROM generation_add_location)
ANTI JOIN county_directory ON state_key = upper(state) AND county_key = upper(county)
