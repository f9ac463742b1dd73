-- uses: county_year_panel
SELECT coalesce(quartile, 0) AS exposure_group, year, count(*) AS n_counties,
       avg(shale_index) AS mean_index, avg(cap_coal) AS mean_coal, avg(cap_ng) AS mean_ng,
       avg(cap_re) AS mean_re
FROM county_year_panel
LEFT JOIN (
    SELECT fips_5, ceil(4 * cume_dist() OVER (ORDER BY round(shale_index, 9)))::INTEGER AS quartile
    FROM (SELECT DISTINCT fips_5, shale_index FROM county_year_panel WHERE shale_index > 0)
) USING (fips_5)
WHERE shale_index IS NOT NULL
GROUP BY ALL
