SELECT task_id, row_no,
       nullif(trim(substring(unit_ref, 1, 10), ' '), '') AS building_code,
       nullif(trim(substring(unit_ref, 12, 2), ' '), '') AS floor_no,
       nullif(trim(substring(unit_ref, 15), ' '), '') AS unit_no,
       nullif(trim(substring(lease_state, 3), ' '), 'UNKNOWN') AS state_name,
       nullif(trim(tenant_name, ' '), '') AS tenant_name,
       nullif(trim(contact, ' '), 'none') AS contact,
       nullif(trim(area_sqm, ' '), 'n/a') AS area_sqm,
       nullif(trim(use_class, ' '), '-') AS use_class
FROM raw_leases
