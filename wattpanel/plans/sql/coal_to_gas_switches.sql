-- uses: latest_capacity_filings, plant_analysis_rows
WITH last_coal AS (
    SELECT facilid, year AS last_coal_year, mw_1 AS coal_mw, coalesce(mw_3, 0) AS gas_before
    FROM latest_capacity_filings
    WHERE mw_1 > 0
    QUALIFY year = max(year) OVER (PARTITION BY facilid)
),
exits AS (
    SELECT facilid, last_coal_year, min(year) AS exit_year, coal_mw, gas_before
    FROM last_coal
    JOIN latest_capacity_filings USING (facilid)
    WHERE year > last_coal_year AND mw_1 = 0
    GROUP BY ALL
)
SELECT facilid, last_coal_year, exit_year, coal_mw, gas_before,
       max(coalesce(mw_3, 0)) AS gas_after, gas_after > gas_before AS switched,
       max(shale_index) AS shale_index
FROM exits
JOIN latest_capacity_filings USING (facilid)
LEFT JOIN (SELECT DISTINCT facilid, shale_index FROM plant_analysis_rows) USING (facilid)
WHERE year::BIGINT - exit_year BETWEEN 0 AND 2
GROUP BY facilid, last_coal_year, exit_year, coal_mw, gas_before
