-- Stored technicians sharing a tenant and a name key (NFC, trimmed, spaces collapsed, upper case).
WITH keyed AS (
    SELECT id, company_id, name,
           upper(regexp_replace(trim(nfc_normalize(name)), '\s+', ' ', 'g')) AS name_key
    FROM technicians
)
SELECT id, company_id, name_key, name
FROM keyed
WHERE (company_id, name_key) IN (
    SELECT company_id, name_key FROM keyed GROUP BY company_id, name_key HAVING count(*) > 1)
