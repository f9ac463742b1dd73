-- uses: canonical_ids, capacity_numbers
SELECT id AS facilid, year, s1.megawatts AS mw_1, s2.megawatts AS mw_2, s3.megawatts AS mw_3,
       s4.megawatts AS mw_4, s5.megawatts AS mw_5, s6.megawatts AS mw_6, s7.megawatts AS mw_7,
       s8.megawatts AS mw_8, s9.megawatts AS mw_9, s10.megawatts AS mw_10, s11.megawatts AS mw_11,
       s12.megawatts AS mw_12, filed_at, count(*) OVER (PARTITION BY id, year) AS n_filings
FROM plant_capacity
JOIN canonical_ids ON raw = plant_capacity.facilid
LEFT JOIN capacity_numbers s1 ON s1.raw_text = capacity_source_1
LEFT JOIN capacity_numbers s2 ON s2.raw_text = capacity_source_2
LEFT JOIN capacity_numbers s3 ON s3.raw_text = capacity_source_3
LEFT JOIN capacity_numbers s4 ON s4.raw_text = capacity_source_4
LEFT JOIN capacity_numbers s5 ON s5.raw_text = capacity_source_5
LEFT JOIN capacity_numbers s6 ON s6.raw_text = capacity_source_6
LEFT JOIN capacity_numbers s7 ON s7.raw_text = capacity_source_7
LEFT JOIN capacity_numbers s8 ON s8.raw_text = capacity_source_8
LEFT JOIN capacity_numbers s9 ON s9.raw_text = capacity_source_9
LEFT JOIN capacity_numbers s10 ON s10.raw_text = capacity_source_10
LEFT JOIN capacity_numbers s11 ON s11.raw_text = capacity_source_11
LEFT JOIN capacity_numbers s12 ON s12.raw_text = capacity_source_12
WHERE id IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, year
    ORDER BY filed_at DESC, mw_1 DESC, mw_2 DESC, mw_3 DESC, mw_4 DESC, mw_5 DESC, mw_6 DESC,
             mw_7 DESC, mw_8 DESC, mw_9 DESC, mw_10 DESC, mw_11 DESC, mw_12 DESC
) = 1
