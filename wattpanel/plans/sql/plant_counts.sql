-- uses: normalize_plant_ids, plant_register
SELECT table_name, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
       coalesce(sum(n_rows) FILTER (plant_id IS NULL), 0)::BIGINT AS n_bad_id_rows,
       count(DISTINCT plant_id) AS n_plants,
       n_plants + (n_bad_id_rows > 0)::INTEGER AS n_plants_with_missing,
       count(DISTINCT plant_id) FILTER (plant_code IS NULL) AS n_unregistered
FROM (SELECT unnest(['plant_locations', 'plant_capacity', 'plant_generation']) AS table_name)
LEFT JOIN normalize_plant_ids USING (table_name)
LEFT JOIN (SELECT DISTINCT plant_code FROM plant_register) ON plant_code = plant_id
GROUP BY table_name
