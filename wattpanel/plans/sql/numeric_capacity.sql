-- The scored capacity filings with the four studied sources as numbers.
-- uses: capacity_add_shale, capacity_numbers
SELECT scored.*, coal.megawatts AS coal_mw, ng.megawatts AS ng_mw, wind.megawatts AS wind_mw,
       solar.megawatts AS solar_mw
FROM capacity_add_shale scored
LEFT JOIN capacity_numbers coal ON coal.raw_text = capacity_source_1
LEFT JOIN capacity_numbers ng ON ng.raw_text = capacity_source_3
LEFT JOIN capacity_numbers wind ON wind.raw_text = capacity_source_4
LEFT JOIN capacity_numbers solar ON solar.raw_text = capacity_source_5
