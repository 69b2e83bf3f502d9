SELECT package_id, * EXCLUDE (package_id) FROM app_payloads JOIN bank_registry USING (package_id)
