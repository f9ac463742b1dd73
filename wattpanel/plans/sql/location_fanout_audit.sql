-- uses: filing_ids, register_places
SELECT dataset, facilid AS plant_id, count(*) AS n_fact_rows, n_location_rows, n_places,
       count(*) * (n_location_rows - 1) AS extra_rows
FROM filing_ids
JOIN register_places ON plant_code IS NOT DISTINCT FROM facilid
WHERE n_location_rows > 1
GROUP BY dataset, facilid, n_location_rows, n_places
