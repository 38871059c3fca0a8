WITH timers AS (
    SELECT *, last_update::timestamp + to_months(coalesce(download_interval.n_months, 0))
              + to_days(coalesce(download_interval.n_days, 0))
              + to_hours(coalesce(download_interval.n_hours, 0)) AS due_at
    FROM import_source
    WHERE automate AND download_interval IS NOT NULL
)
SELECT import_name, download_link, due_at, date_sub('hour', due_at, TIMESTAMP '2026-01-01 03:00') AS hours_overdue
FROM timers
WHERE due_at <= TIMESTAMP '2026-01-01 03:00'
