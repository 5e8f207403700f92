SELECT student_id, course_id, total_sessions, attended,
       CASE WHEN total_sessions IS NULL OR attended IS NULL THEN 'MISSING_COUNT'
            WHEN least(total_sessions, attended) < 0 THEN 'NEGATIVE_COUNT'
            WHEN total_sessions = 0 THEN 'NO_SESSIONS'
            ELSE 'MORE_THAN_HELD' END AS problem
FROM attendance
WHERE (total_sessions > 0 AND attended BETWEEN 0 AND total_sessions) IS NOT TRUE
