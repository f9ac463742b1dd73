-- uses: plant_register, state_crosswalk, county_crosswalk, padded_scores
SELECT lookup_name, key_1, key_2, count(*) AS n_rows
FROM (
    SELECT 'states', govs_state_code, fips_state_code FROM state_crosswalk
    UNION ALL SELECT 'locations', plant_code, NULL FROM plant_register
    UNION ALL SELECT 'scores', fips_5, play FROM padded_scores
    UNION ALL
    SELECT 'counties', fips_state_code,
           upper(regexp_replace(county_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    FROM county_crosswalk
) lookups (lookup_name, key_1, key_2)
WHERE key_1 IS NOT NULL AND (key_2 IS NOT NULL OR lookup_name = 'locations')
GROUP BY ALL
HAVING count(*) > 1
