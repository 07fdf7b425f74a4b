-- uses: spend_measures_cube
SELECT region, month, budget_variance FROM spend_measures_cube WHERE level = 2
