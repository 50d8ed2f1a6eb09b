-- Vendor ids that share names, by brute force over every pair and every path.
WITH RECURSIVE aliases AS (
    SELECT DISTINCT
        vendor_id,
        nullif(regexp_replace(lower(vendor_name), '[\t-\r\x85\pZ.,]', '', 'g'), '') AS name_key
    FROM stg_vendor_contracts
    WHERE vendor_id IS NOT NULL
),
paths (vendor_id, member) AS (
    SELECT vendor_id, vendor_id FROM aliases
    UNION
    SELECT paths.vendor_id, other.vendor_id
    FROM paths
    JOIN aliases AS one ON one.vendor_id = paths.member
    JOIN aliases AS other USING (name_key)
)
SELECT
    paths.vendor_id,
    min(member) AS group_id,
    count(DISTINCT member) AS group_size,
    ifnull(sum(revised_contract_value), 0) AS group_contract_value
FROM paths
JOIN stg_vendor_contracts AS contract ON contract.vendor_id = paths.member
GROUP BY ALL
