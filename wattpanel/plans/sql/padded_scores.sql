-- The score rows with their county code padded to five characters.
SELECT *, repeat('0', 5 - length(bare)) || bare AS fips_5
FROM (SELECT *, regexp_replace(fips, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare
      FROM shale_scores)
