-- Per plant: its register rows, the distinct places they name, and one of those places.
-- uses: plant_register
SELECT plant_code, count(*) AS n_location_rows,
       count(DISTINCT [upper(state), upper(county)]) AS n_places,
       min(upper(state)) AS a_state, min(upper(county)) AS a_county
FROM plant_register
GROUP BY plant_code
