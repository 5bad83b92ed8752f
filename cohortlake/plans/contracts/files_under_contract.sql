-- The files that have a schema and cite a known contract.
SELECT DISTINCT file_id, contract_id, compatibility_mode
FROM landing_files JOIN contract_versions USING (contract_id)
WHERE file_schema IS NOT NULL
