-- uses: unmatched_filings
SELECT upper(state) AS state_clean, upper(county) AS county_clean,
       count(DISTINCT facilid) AS n_plants,
       count(*) FILTER (dataset = 'capacity') AS n_capacity_rows,
       count(*) FILTER (dataset = 'generation') AS n_generation_rows,
       rank() OVER (ORDER BY count(*) DESC) AS loss_rank
FROM unmatched_filings
WHERE plant_code IS NOT NULL
GROUP BY 1, 2
