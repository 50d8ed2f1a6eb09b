-- The number and value of contracts per line.
SELECT
    project_id,
    cost_code,
    count(*) AS contract_count,
    sum(original_contract_value) AS total_original_contract,
    sum(approved_amendments) AS total_amendments,
    sum(revised_contract_value) AS total_revised_contract
FROM stg_vendor_contracts
GROUP BY ALL
