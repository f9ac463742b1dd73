-- uses: padded_scores
SELECT fips_5, count(*) AS n_rows,
       coalesce(sum(valscorew) FILTER (isfinite(valscorew)), 0) AS shale_valscorew_sum,
       max(valscorem) FILTER (isfinite(valscorem)) AS shale_valscorem_max,
       CASE WHEN shale_valscorew_sum > -1 THEN ln(1 + shale_valscorew_sum) END AS shale_index
FROM padded_scores
WHERE fips IS NOT NULL
GROUP BY fips_5
