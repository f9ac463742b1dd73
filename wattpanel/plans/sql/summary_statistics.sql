-- uses: plant_analysis_rows
SELECT exposed, post, variable_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
       avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.99) AS p99, max(x) AS maximum
FROM (SELECT *, shale_index > 0 AS exposed FROM plant_analysis_rows WHERE shale_post IS NOT NULL)
UNPIVOT INCLUDE NULLS (x FOR variable_name IN (cap_coal, cap_ng, cap_re, shale_index))
GROUP BY ALL
