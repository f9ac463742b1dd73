-- uses: numeric_capacity
SELECT *, cap_wind + cap_solar AS cap_re, shale_valscorew_sum AS shale_raw,
       CASE WHEN shale_raw > -1 THEN ln(1 + shale_raw) END AS shale_index,
       (year >= 2010)::INTEGER AS post, shale_index * post AS shale_post
FROM (
    SELECT fips_5, year, coalesce(sum(coal_mw), 0) AS cap_coal, coalesce(sum(ng_mw), 0) AS cap_ng,
           coalesce(sum(wind_mw), 0) AS cap_wind, coalesce(sum(solar_mw), 0) AS cap_solar,
           max(shale_valscorew_sum) AS shale_valscorew_sum,
           max(shale_valscorem_max) AS shale_valscorem_max
    FROM numeric_capacity
    WHERE fips_5 IS NOT NULL AND year IS NOT NULL
    GROUP BY fips_5, year
)
