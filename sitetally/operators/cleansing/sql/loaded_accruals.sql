-- The typed accruals rows whose key is filled and unique.
-- uses: cleansed_accruals
SELECT *
FROM cleansed_accruals
WHERE accrual_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY accrual_id) = 1
