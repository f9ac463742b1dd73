-- uses: canonical_ids
SELECT *, count(*) OVER filings AS n_filings
FROM (
    SELECT id AS facilid, unit_id, source_code, year, month,
           CASE WHEN isfinite(net_mwh) THEN net_mwh END AS net_mwh,
           CASE WHEN isfinite(fuel_mmbtu) THEN fuel_mmbtu END AS fuel_mmbtu, filed_at
    FROM plant_generation
    JOIN canonical_ids ON raw = plant_generation.facilid
)
WHERE COLUMNS(['facilid', 'unit_id', 'source_code', 'year', 'month']) IS NOT NULL
WINDOW filings AS (PARTITION BY facilid, unit_id, source_code, year, month)
QUALIFY row_number() OVER (filings ORDER BY filed_at DESC, net_mwh DESC, fuel_mmbtu DESC) = 1
