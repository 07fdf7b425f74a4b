-- uses: spend_measures_cube
SELECT region, month, overall_burn_rate FROM spend_measures_cube WHERE level = 2
