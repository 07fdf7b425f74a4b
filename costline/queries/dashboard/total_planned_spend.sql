-- uses: spend_measures_cube
SELECT region, month, total_planned_spend FROM spend_measures_cube WHERE level = 2
