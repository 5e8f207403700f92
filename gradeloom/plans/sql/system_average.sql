SELECT avg(0.4 * midterm + 0.6 * final_exam) AS average FROM grades
