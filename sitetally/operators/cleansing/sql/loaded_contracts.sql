-- The typed vendor_contracts rows whose key is filled and unique.
-- uses: cleansed_contracts
SELECT *
FROM cleansed_contracts
WHERE contract_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY contract_id) = 1
