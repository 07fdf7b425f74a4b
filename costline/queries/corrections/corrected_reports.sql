-- The corrected reports in the layout of the raw ones.
-- uses: apply_corrections
SELECT * EXCLUDE (last_change_id), NULL::TIMESTAMP AS received_at FROM apply_corrections
