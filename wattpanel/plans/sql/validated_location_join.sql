-- uses: register_places
SELECT id AS facilid, unit_id, source_code, year, month, filed_at,
       CASE WHEN n_places = 1 THEN a_state END AS state_clean,
       CASE WHEN n_places = 1 THEN a_county END AS county_clean,
       CASE WHEN n_places = 1 THEN 'both' WHEN n_places > 1 THEN 'conflict' ELSE 'left_only' END
           AS match_status
FROM plant_generation
LEFT JOIN canonical_ids ON raw = plant_generation.facilid
LEFT JOIN register_places ON plant_code = id
