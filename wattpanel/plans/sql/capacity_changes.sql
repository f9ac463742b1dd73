-- uses: capacity_by_source
SELECT *, mw - previous_mw AS change_mw,
       CASE WHEN previous_mw = 0 THEN 'added' WHEN mw = 0 THEN 'retired'
            WHEN mw > previous_mw THEN 'expanded' ELSE 'reduced' END AS change_kind
FROM (
    SELECT facilid, source_code, year, lag(year) OVER series AS previous_year,
           lag(mw) OVER series AS previous_mw, mw
    FROM capacity_by_source
    WHERE mw >= 0
    WINDOW series AS (PARTITION BY facilid, source_code ORDER BY year)
)
WHERE mw <> previous_mw
