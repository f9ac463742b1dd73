-- uses: canonical_ids, plant_register
SELECT id AS facilid,
       regexp_replace(utilid, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS utilid,
       filing.* EXCLUDE (facilid, utilid), plant_register.*
FROM plant_capacity filing
LEFT JOIN canonical_ids ON raw = filing.facilid
LEFT JOIN plant_register ON plant_code = id
