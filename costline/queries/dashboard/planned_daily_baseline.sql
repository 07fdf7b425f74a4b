-- uses: spend_measures_cube
SELECT region, month, planned_daily_baseline FROM spend_measures_cube WHERE level = 2
