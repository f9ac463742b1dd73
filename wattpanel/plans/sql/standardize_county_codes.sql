-- uses: padded_scores
SELECT 'text' AS kind, fips AS raw_text, NULL::DOUBLE AS raw_number, fips_5 AS padded,
       right('00000' || trim(fips, ' '), 5) AS last_five, count(*) AS n_values
FROM padded_scores
GROUP BY ALL
UNION ALL
SELECT 'number', NULL, nullif(number, 'NaN'), code, code, count(*)
FROM (
    SELECT number,
           CASE WHEN isfinite(number) AND number >= 0 THEN printf('%05.0f', abs(number)) END AS code
    FROM (SELECT unnest([county_fips, neighbor_fips]) AS number FROM county_adjacency)
)
GROUP BY ALL
