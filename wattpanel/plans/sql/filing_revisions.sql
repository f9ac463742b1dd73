-- uses: capacity_by_source
WITH filings AS (
    SELECT id, year, list(megawatts ORDER BY heading) AS figures, sum(megawatts) AS mw
    FROM (SELECT *, row_number() OVER () AS filing FROM plant_capacity)
    UNPIVOT INCLUDE NULLS (raw_text FOR heading IN (COLUMNS('^capacity_source_')))
    JOIN canonical_ids ON raw = facilid
    LEFT JOIN capacity_numbers USING (raw_text)
    WHERE id IS NOT NULL AND year IS NOT NULL
    GROUP BY filing, id, year
),
plants AS (
    SELECT year, count(*) AS n, count(DISTINCT figures) AS n_versions, sum(mw) AS mw
    FROM filings
    GROUP BY id, year
)
SELECT year, count(*) AS n_plants, count(*) FILTER (n > 1) AS n_refiled,
       count(*) FILTER (n_versions > 1) AS n_revised, coalesce(sum(mw), 0) AS filed_mw,
       coalesce(max(standing), 0) AS current_mw
FROM plants
LEFT JOIN (SELECT year, sum(mw) AS standing FROM capacity_by_source GROUP BY year) USING (year)
GROUP BY year
