-- The canonical ids and the year of every filing of both kinds.
-- uses: canonical_ids
SELECT dataset, plant.id AS facilid, utility.id AS utilid, year
FROM (SELECT 'capacity' AS dataset, facilid, utilid, year FROM plant_capacity
      UNION ALL SELECT 'generation', facilid, utilid, year FROM plant_generation) filing
LEFT JOIN canonical_ids plant ON plant.raw = filing.facilid
LEFT JOIN canonical_ids utility ON utility.raw = filing.utilid
