-- uses: county_borders, county_year_panel
WITH RECURSIVE rings (hops, ring, seen) AS (
    SELECT 0, list(fips_5), list(fips_5) FROM county_shale_scores WHERE shale_index > 0
    UNION ALL
    SELECT hops + 1, list(DISTINCT b), any_value(seen) || list(DISTINCT b)
    FROM (SELECT hops, seen, unnest(ring) AS a FROM rings)
    JOIN county_borders USING (a)
    WHERE NOT list_contains(seen, b)
    GROUP BY hops
)
SELECT hops, year, count(*) AS n_counties, sum(cap_coal) AS cap_coal, sum(cap_ng) AS cap_ng,
       sum(cap_re) AS cap_re
FROM county_year_panel
LEFT JOIN (SELECT hops, unnest(ring) AS fips_5 FROM rings) USING (fips_5)
GROUP BY ALL
