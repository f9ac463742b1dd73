-- uses: latest_generation_filings, plant_register, county_directory, county_shale_scores
WITH counties AS (
    SELECT *,
           regexp_replace(fips_state_county_5digit, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
               AS bare,
           repeat('0', 5 - length(bare)) || bare AS fips_5
    FROM county_directory
    WHERE fips_state_county_5digit IS NOT NULL
),
totals AS (
    SELECT fips_5, year, count(*) AS n_rows,
           coalesce(sum(net_mwh) FILTER (source_code = 1), 0) AS gen_coal,
           coalesce(sum(net_mwh) FILTER (source_code = 3), 0) AS gen_ng,
           coalesce(sum(net_mwh) FILTER (source_code IN (4, 5)), 0) AS gen_re,
           coalesce(sum(net_mwh), 0) AS gen_total,
           max(CASE WHEN shale_valscorew_sum IS NULL THEN 0 ELSE shale_index END) AS shale_index
    FROM latest_generation_filings
    JOIN plant_register ON plant_code = facilid
    JOIN counties ON state_key = upper(state) AND county_key = upper(county)
    LEFT JOIN county_shale_scores USING (fips_5)
    GROUP BY fips_5, year
)
SELECT *, (year >= 2010)::INTEGER AS post, shale_index * post AS shale_post FROM totals
