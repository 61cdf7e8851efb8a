-- Contacts after their latest update.
SELECT * FROM contacts ANTI JOIN contact_updates ON contact_id = id
UNION ALL
SELECT contact_id, prefix_id, zip_code, town_clean, code_geo
FROM contact_updates
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT is_deleted
