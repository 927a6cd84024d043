WITH attempts AS (
  SELECT student_id AS student, upper(regexp_replace(course_id, '^\s+|\s+$', '', 'g')) AS course, term, max(grade) AS best
  FROM enrolment WHERE student_id IS NOT NULL AND grade IS NOT NULL GROUP BY ALL
), tries AS (
  SELECT student, course, min(term) AS tried, arg_min(best, term) >= 6 AS succeeded FROM attempts GROUP BY ALL
), pairs AS (
  SELECT DISTINCT a.course AS earlier_course, b.course AS later_course, b.student, succeeded
  FROM tries b JOIN attempts a ON a.student = b.student AND a.course <> b.course AND a.best >= 6 AND a.term < b.tried
), ready AS (
  SELECT earlier_course, later_course, count(*) AS prepared, count_if(succeeded) AS prepared_passed FROM pairs GROUP BY ALL
)
SELECT earlier_course, later_course, prepared, CAST(prepared_passed AS BIGINT) AS prepared_passed,
       tried_by - prepared AS others, CAST(passed_by - prepared_passed AS BIGINT) AS others_passed,
       prepared_passed / prepared AS prepared_rate, (passed_by - prepared_passed) / nullif(tried_by - prepared, 0) AS others_rate
FROM ready JOIN (SELECT course AS later_course, count(*) AS tried_by, count_if(succeeded) AS passed_by FROM tries GROUP BY course) USING (later_course)
