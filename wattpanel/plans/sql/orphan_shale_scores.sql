-- uses: capacity_add_shale
SELECT orphan.fips_5, orphan.shale_valscorew_sum, current_fips,
       count(filing.fips_5) AS n_capacity_rows, count(DISTINCT facilid) AS n_plants
FROM (
    SELECT fips_5, shale_valscorew_sum,
           (SELECT min(fips_state_county_2007) FROM county_crosswalk
            WHERE fips_state_code || fips_county_2002 = fips_5) AS current_fips
    FROM county_shale_scores
    WHERE NOT EXISTS (SELECT 1 FROM county_crosswalk WHERE fips_state_county_2007 = fips_5)
) orphan
LEFT JOIN capacity_add_shale filing ON filing.fips_5 = current_fips
GROUP BY ALL
