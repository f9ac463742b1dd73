-- uses: capacity_by_source, latest_generation_filings
SELECT facilid, year, source_code, mw AS capacity_mw, net_mwh,
       CASE WHEN n IS NULL THEN 'capacity_only' WHEN mw IS NULL THEN 'generation_only'
            ELSE 'both' END AS coverage,
       net_mwh / (mw * 24 * dayofyear(make_date(2000 + year % 400, 12, 31))) AS capacity_factor
FROM (SELECT * FROM capacity_by_source WHERE mw > 0)
FULL JOIN (SELECT facilid, year, source_code, sum(net_mwh) AS net_mwh, count(*) AS n
           FROM latest_generation_filings
           GROUP BY ALL) USING (facilid, year, source_code)
