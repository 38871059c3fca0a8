SELECT task_id, row_no,
       nullif(trim(translate(split_part(contact, '@', 2),
                             'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' '), '') AS mail_domain,
       nullif(trim(replace(replace(monthly_rent, '.', ''), ',', '.'), ' '), '') AS rent_text,
       CASE WHEN end_date <> 'open' THEN trim(concat_ws('-', split_part(end_date, '.', 3),
            split_part(end_date, '.', 2), split_part(end_date, '.', 1)), ' ') END AS end_iso,
       trim(lease_no || ' @ ' || unit_ref, ' ') AS unit_label,
       CASE WHEN trim(use_class, ' ') IN ('OFFICE', 'RETAIL') THEN 'core' ELSE 'other' END AS segment
FROM raw_leases
