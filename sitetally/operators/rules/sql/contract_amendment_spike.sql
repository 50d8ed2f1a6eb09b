-- Contracts whose amendments are large against the original value.
SELECT
    contract_id,
    project_id,
    cost_code,
    vendor_name,
    round(original_contract_value * 0.0000001, 2)::DECIMAL(38, 2) AS original_contract_cr,
    round(approved_amendments * 0.0000001, 2)::DECIMAL(38, 2) AS approved_amendments_cr,
    round(
        (abs(approved_amendments)::DECIMAL(38, 2) * 1000000)::HUGEINT
        // nullif((original_contract_value * 100)::HUGEINT, 0) * 0.01, 1
    )::DECIMAL(38, 1) AS amendment_pct
FROM stg_vendor_contracts
WHERE original_contract_value > 0 AND abs(approved_amendments) > 0.20 * original_contract_value
