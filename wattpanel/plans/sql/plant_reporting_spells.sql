-- uses: filing_ids
SELECT facilid, (row_number() OVER spells)::INTEGER AS spell_no, min(year) AS first_year,
       max(year) AS last_year, count(*) AS n_years,
       min(year)::BIGINT - lag(max(year)) OVER spells - 1 AS gap_before
FROM (
    SELECT DISTINCT facilid, year,
           year - dense_rank() OVER (PARTITION BY facilid ORDER BY year) AS run
    FROM filing_ids
    WHERE dataset = 'capacity' AND facilid IS NOT NULL AND year IS NOT NULL
)
GROUP BY facilid, run
WINDOW spells AS (PARTITION BY facilid ORDER BY run)
