-- uses: unmatched_filings
SELECT dataset, facilid, utilid, year, state, county,
       CASE WHEN facilid IS NULL THEN 'bad_id'
            WHEN plant_code IS NULL THEN 'no_location'
            WHEN coalesce(state, '') = '' OR coalesce(county, '') = '' THEN 'no_name'
            WHEN known IS NULL THEN 'unknown_state'
            ELSE 'unknown_county' END AS reason
FROM unmatched_filings
LEFT JOIN (
    SELECT DISTINCT upper(regexp_replace(state_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    FROM state_crosswalk
) states (known) ON known = upper(state)
