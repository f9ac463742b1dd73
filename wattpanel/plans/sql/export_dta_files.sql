-- uses: capacity_add_shale
SELECT coalesce(facilid, '') AS facilid,
       coalesce(utilid, '') AS utilid,
       CASE WHEN year BETWEEN -2147483647 AND 2147483620 THEN year END AS year,
       coalesce(capacity_source_1, '') AS capacity_source_1,
       coalesce(capacity_source_3, '') AS capacity_source_3,
       coalesce(capacity_source_4, '') AS capacity_source_4,
       coalesce(capacity_source_5, '') AS capacity_source_5,
       coalesce(plant_name, '') AS plant_name,
       coalesce(county, '') AS county,
       coalesce(state, '') AS state,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       coalesce(fips_5, '') AS fips_5,
       shale_valscorew_sum,
       shale_valscorem_max
FROM capacity_add_shale
