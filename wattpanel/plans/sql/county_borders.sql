-- Every listed pair of county codes, in both directions.
WITH codes AS (
    SELECT CASE WHEN isfinite(county_fips) AND county_fips >= 0
                THEN printf('%05.0f', abs(county_fips)) END AS a,
           CASE WHEN isfinite(neighbor_fips) AND neighbor_fips >= 0
                THEN printf('%05.0f', abs(neighbor_fips)) END AS b
    FROM county_adjacency
)
SELECT a, b FROM codes UNION SELECT b, a FROM codes
