-- uses: county_borders, county_shale_scores
WITH counties AS (
    SELECT DISTINCT a AS code, CASE WHEN fips_5 IS NULL THEN 0 ELSE shale_index END AS shale_index
    FROM county_borders
    LEFT JOIN county_shale_scores ON fips_5 = a
)
SELECT a AS fips_5, own.shale_index, count(other.code) AS n_neighbors,
       count(*) FILTER (other.shale_index > 0) AS n_shale_neighbors,
       avg(other.shale_index) AS neighbor_index
FROM county_borders
JOIN counties own ON own.code = a
LEFT JOIN counties other ON other.code = nullif(b, a)
GROUP BY ALL
