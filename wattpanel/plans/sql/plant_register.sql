-- The plant register with canonical ids and stripped place names.
-- uses: canonical_ids
SELECT plant.id AS plant_code, utility.id AS utility_id, plant_name, utility_name,
       regexp_replace(county, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS county,
       regexp_replace(state, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS state,
       longitude, latitude
FROM plant_locations
LEFT JOIN canonical_ids plant ON plant.raw = plant_locations.plant_code
LEFT JOIN canonical_ids utility ON utility.raw = plant_locations.utility_id
