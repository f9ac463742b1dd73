-- Every distinct capacity text of each source, with the number it stands for.
SELECT source_code, raw_text, CASE WHEN isfinite(number) THEN number END AS megawatts, n_rows
FROM (
    SELECT *,
           regexp_replace(replace(raw_text, ',', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
               AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(bare AS DOUBLE) END AS number
    FROM (
        SELECT split_part(heading, '_', 3)::INTEGER AS source_code, raw_text, count(*) AS n_rows
        FROM plant_capacity
        UNPIVOT INCLUDE NULLS (raw_text FOR heading IN (COLUMNS('^capacity_source_')))
        GROUP BY ALL
    )
)
