-- Every spelling of a plant or owner id, with its canonical form.
SELECT raw, CASE WHEN number = trunc(number) THEN try_cast(number AS BIGINT)::VARCHAR END AS id
FROM (
    SELECT raw,
           regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(bare AS DECIMAL(38, 18)) END AS number
    FROM (SELECT unnest([facilid, utilid]) AS raw FROM plant_capacity
          UNION SELECT unnest([facilid, utilid]) FROM plant_generation
          UNION SELECT unnest([plant_code, utility_id]) FROM plant_locations)
)
