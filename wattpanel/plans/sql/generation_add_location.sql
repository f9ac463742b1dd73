-- uses: canonical_ids, plant_register
SELECT id AS facilid,
       regexp_replace(utilid, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS utilid,
       filing.plant_name, unit_id, source_code, year, month,
       nullif(net_mwh, 'NaN') AS net_mwh, nullif(fuel_mmbtu, 'NaN') AS fuel_mmbtu, filed_at,
       remarks, plant_code, utility_id, plant_register.plant_name AS plant_name_loc, utility_name,
       county, state, longitude, latitude
FROM plant_generation filing
LEFT JOIN canonical_ids ON raw = filing.facilid
LEFT JOIN plant_register ON plant_code = id
