-- The grades that the session's user may see as a student, a teacher or a department head.
CREATE OR REPLACE TEMPORARY VIEW visible_grades AS
SELECT * EXCEPT (user_name) FROM grades_by_user_name WHERE user_name = current_user()
