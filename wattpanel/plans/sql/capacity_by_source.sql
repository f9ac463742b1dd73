-- The current capacity of each plant, year and source, where it could be read.
-- uses: latest_capacity_filings
SELECT facilid, year, split_part(heading, '_', 2)::INTEGER AS source_code, mw
FROM latest_capacity_filings
UNPIVOT (mw FOR heading IN (COLUMNS('^mw_')))
