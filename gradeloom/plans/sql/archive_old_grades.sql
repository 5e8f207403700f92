SELECT *, CASE WHEN graded_on < DATE '2021-07-01' THEN 'archive' ELSE 'live' END AS store,
       CASE WHEN graded_on < DATE '2020-07-01' THEN DATE '2025-07-01'
            WHEN graded_on < DATE '2021-07-01' THEN DATE '2026-07-01' END AS archived_on
FROM grades
