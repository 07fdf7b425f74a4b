-- uses: clean_telemetry
SELECT * FROM clean_telemetry
