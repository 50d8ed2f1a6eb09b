-- The staged accruals with the export upserted.
-- uses: loaded_accruals
SELECT * FROM loaded_accruals
UNION ALL
SELECT * FROM stg_accruals ANTI JOIN loaded_accruals USING (accrual_id)
