-- The number for each capacity text, whatever its source.
-- uses: parse_capacity_values
SELECT DISTINCT raw_text, megawatts FROM parse_capacity_values
