-- uses: county_borders, plant_analysis_rows
WITH RECURSIVE shale AS (SELECT * FROM county_shale_scores WHERE shale_index > 0),
linked (fips_5, other) AS (
    SELECT fips_5, fips_5 FROM shale
    UNION
    SELECT linked.fips_5, b
    FROM linked
    JOIN county_borders ON a = other
    JOIN shale ON shale.fips_5 = b
),
members AS (SELECT fips_5, min(other) AS region_id FROM linked GROUP BY fips_5)
SELECT fips_5, region_id, count(*) OVER whole AS n_counties,
       sum(shale_valscorew_sum) OVER whole AS region_score, coalesce(plants, 0) AS n_plants
FROM members
JOIN shale USING (fips_5)
LEFT JOIN (SELECT region_id, count(DISTINCT facilid) AS plants
           FROM members
           JOIN plant_analysis_rows USING (fips_5)
           GROUP BY region_id) USING (region_id)
WINDOW whole AS (PARTITION BY region_id)
