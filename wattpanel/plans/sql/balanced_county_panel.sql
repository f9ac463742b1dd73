-- uses: county_year_panel
SELECT fips_5, year, panel.post IS NOT NULL AS observed, coalesce(cap_coal, 0) AS cap_coal,
       coalesce(cap_ng, 0) AS cap_ng, coalesce(cap_re, 0) AS cap_re, grid.shale_index,
       (year >= 2010)::INTEGER AS post, grid.shale_index * (year >= 2010)::INTEGER AS shale_post
FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM county_year_panel)) AS year
      FROM (SELECT DISTINCT fips_5, shale_index FROM county_year_panel)) grid
LEFT JOIN county_year_panel panel USING (fips_5, year)
