"""Plans that query the SQL views and table functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloom import sql_access
from gradeloom.functions.scoring import exam_score_tenths
from gradeloom.session import unless_set
from gradeloom.sources.folders import staged
from gradeloom.sources.records import Records

AVERAGES_BY_DEPARTMENT_SQL = """
SELECT dept_id,
       count(*) AS student_count,
       min(average) AS lowest_average,
       avg(average) AS mean_average,
       max(average) AS highest_average
FROM enrolled_student_averages JOIN students USING (student_id)
GROUP BY dept_id
"""

# Spark decorrelates each lateral call into a single join, so the functions run once for all requests.
ACHIEVERS_BY_MINIMUM_SQL = """
WITH requests AS (
  SELECT dept_id, explode(array_distinct(:minimums)) AS min_average FROM departments
),
answers AS (
  SELECT r.dept_id, r.min_average, a.student_id, t.line_count
  FROM requests r
  JOIN LATERAL department_achievers(r.dept_id, r.min_average) a
  LEFT JOIN LATERAL (SELECT count(*) AS line_count FROM graded_transcript(a.student_id) GROUP BY student_id) t
  UNION ALL
  SELECT dept_id, min_average, NULL, 0 FROM requests
)
SELECT dept_id, min_average, count(student_id) AS achiever_count, sum(line_count) AS transcript_lines
FROM answers
GROUP BY dept_id, min_average
"""

# Stack each grade into a student row (for the totals) and a course row (for the course count).
# Two COUNT(DISTINCT) aggregates would expand each grade into three rows instead.
ACCESS_BY_USER_NAME_SQL = """
SELECT user_name,
       coalesce(grade_count, 0) AS grade_count,
       coalesce(student_count, 0) AS student_count,
       coalesce(course_count, 0) AS course_count,
       average
FROM (SELECT DISTINCT user_name FROM {logins} WHERE user_name IS NOT NULL)
LEFT JOIN (
  SELECT user_name, sum(grades) AS grade_count, count_if(is_student AND id IS NOT NULL) AS student_count,
         count_if(NOT is_student AND id IS NOT NULL) AS course_count,
         try_divide(sum(tenths_sum), 10 * sum(scored_count)) AS average
  FROM (
    SELECT user_name, is_student, id, count_if(is_student) AS grades, sum(tenths) AS tenths_sum,
           count(tenths) AS scored_count
    FROM (
      SELECT user_name, stack(2, true, student_id, tenths, false, course_id, NULL) AS (is_student, id, tenths)
      FROM {visible}
    )
    GROUP BY user_name, is_student, id
  )
  GROUP BY user_name
) USING (user_name)
"""

# Spark sizes partitions by input bytes, but the access review expands each grade to two rows per user who can see it.
_REVIEW_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def sql_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of student averages per department, using the ``enrolled_student_averages`` view."""
    sql_access.register(Records(spark, data_dir), ["enrolled_student_averages"])
    return spark.sql(AVERAGES_BY_DEPARTMENT_SQL)


def sql_report_functions(
    spark: SparkSession, data_dir: str, *, minimums: Sequence[int] = (50, 70, 85)
) -> DataFrame:
    """Count achievers and their transcript lines per department and minimum average, using the table functions."""
    sql_access.register(
        Records(spark, data_dir), ["department_achievers", "graded_transcript"]
    )
    return spark.sql(ACHIEVERS_BY_MINIMUM_SQL, args={"minimums": list(minimums)})


def sql_role_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's access through the ``visible_grades`` view of ``sql_access.create_restricted_session``.

    The result is materialized eagerly, while the smaller advisory partition size is in effect.
    """
    db = Records(spark, data_dir)
    visible_grades = sql_access.grades_by_user_name(db, db.logins).withColumn(
        "tenths", exam_score_tenths()
    )
    with unless_set(spark, _REVIEW_PARTITION_SETTINGS):
        return staged(
            spark.sql(ACCESS_BY_USER_NAME_SQL, logins=db.logins, visible=visible_grades)
        )
