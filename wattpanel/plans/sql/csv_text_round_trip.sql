SELECT CASE WHEN NOT list_contains(missing, plant_code) THEN plant_code END AS plant_code,
       CASE WHEN NOT list_contains(missing, utility_id) THEN utility_id END AS utility_id,
       CASE WHEN NOT list_contains(missing, plant_name) THEN plant_name END AS plant_name,
       CASE WHEN NOT list_contains(missing, utility_name) THEN utility_name END AS utility_name,
       CASE WHEN NOT list_contains(missing, county) THEN county END AS county,
       CASE WHEN NOT list_contains(missing, state) THEN state END AS state,
       CASE WHEN NOT list_contains(missing, site_notes) THEN site_notes END AS site_notes
FROM (
    -- The field values that stand for "no value".
    SELECT *,
           ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing
    FROM plant_locations
)
