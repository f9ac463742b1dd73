-- uses: capacity_add_shale, capacity_numbers
SELECT area_level, area, year, source_code,
       ['coal', 'oil', 'natural gas', 'wind', 'solar', 'hydro', 'biomass', 'nuclear',
        'other fossil', 'other non-fossil', 'other gas', 'other'][source_code] AS source_name,
       sum(megawatts) AS total_mw, count(DISTINCT facilid) AS n_plants,
       sum(megawatts) / sum(sum(megawatts)) OVER (PARTITION BY area_level, area, year) AS share
FROM (
    SELECT unnest(['county', 'state', 'nation']) AS area_level,
           unnest([fips_5, left(fips_5, 2), 'all']) AS area,
           year, split_part(heading, '_', 3)::INTEGER AS source_code, megawatts, facilid
    FROM capacity_add_shale
    UNPIVOT (raw_text FOR heading IN (COLUMNS('^capacity_source_')))
    JOIN capacity_numbers USING (raw_text)
    WHERE megawatts > 0 AND fips_5 IS NOT NULL AND year IS NOT NULL
)
GROUP BY area_level, area, year, source_code
