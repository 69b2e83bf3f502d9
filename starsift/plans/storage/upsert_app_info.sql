WITH {{snapshots}}
SELECT *, 'kept' AS action FROM app_info ANTI JOIN current_listings USING (app_id)
UNION ALL SELECT *, 'updated' FROM current_listings SEMI JOIN app_info USING (app_id)
UNION ALL SELECT *, 'inserted' FROM current_listings ANTI JOIN app_info USING (app_id)
