-- uses: capacity_add_shale, generation_add_fips, unmatched_filings
SELECT stage, n_input, n_rows, n_matched, n_matched / nullif(n_rows, 0) AS match_rate,
       printf('%.1f%%', round_even(1000 * n_matched / nullif(n_rows, 0), 0) / 10) AS match_text,
       missing_county_share
FROM (
    SELECT 'capacity_add_location', (SELECT count(*) FROM plant_capacity), count(*),
           count(plant_code),
           avg((county IS NULL)::INTEGER)
    FROM capacity_add_location
    UNION ALL
    SELECT 'capacity_add_fips', (SELECT count(*) FROM capacity_add_location), count(*),
           count(*) - (SELECT count(*) FROM unmatched_filings WHERE dataset = 'capacity'),
           avg((county IS NULL)::INTEGER)
    FROM capacity_add_fips
    UNION ALL
    SELECT 'generation_add_location', (SELECT count(*) FROM plant_generation), count(*),
           count(plant_code),
           avg((county IS NULL)::INTEGER)
    FROM generation_add_location
    UNION ALL
    SELECT 'generation_add_fips', (SELECT count(*) FROM generation_add_location), count(*),
           count(*) - (SELECT count(*) FROM unmatched_filings WHERE dataset = 'generation'),
           avg((county IS NULL)::INTEGER)
    FROM generation_add_fips
    UNION ALL
    SELECT 'capacity_add_shale', (SELECT count(*) FROM capacity_add_fips), count(*),
           count(*) FILTER (fips_5 IN (SELECT fips_5 FROM county_shale_scores)),
           avg((county IS NULL)::INTEGER)
    FROM capacity_add_shale
) steps (stage, n_input, n_rows, n_matched, missing_county_share)
