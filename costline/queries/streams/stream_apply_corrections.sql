-- uses: apply_corrections
SELECT * FROM apply_corrections
