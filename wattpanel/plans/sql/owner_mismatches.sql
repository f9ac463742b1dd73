-- uses: filing_ids, plant_register
SELECT dataset, facilid, utilid, list_min(owners)::VARCHAR AS register_utility_id,
       min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows
FROM filing_ids
JOIN (SELECT plant_code, list(utility_id::BIGINT) AS owners
      FROM plant_register
      WHERE utility_id IS NOT NULL
      GROUP BY plant_code) ON plant_code = facilid
WHERE NOT list_contains(owners, utilid::BIGINT)
GROUP BY ALL
