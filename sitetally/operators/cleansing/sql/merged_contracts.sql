-- The staged vendor_contracts with the export upserted.
-- uses: loaded_contracts
SELECT * FROM loaded_contracts
UNION ALL
SELECT * FROM stg_vendor_contracts ANTI JOIN loaded_contracts USING (contract_id)
