WITH e AS (
    SELECT DISTINCT * FROM enrolment WHERE student_id IS NOT NULL AND course_id IS NOT NULL
), pc AS (
    SELECT student_id, term, course_id, COUNT(*) AS attempts,
           MAX(COALESCE(grade >= 6, false)) AS passed, COUNT(grade) AS graded
    FROM e GROUP BY ALL
), fp AS (
    SELECT student_id, term, COUNT(*) AS new_passes FROM (
        SELECT student_id, course_id, MIN(term) AS term FROM e WHERE grade >= 6 GROUP BY ALL)
    GROUP BY ALL
), pt AS (
    SELECT student_id, term, COUNT(*) AS courses, CAST(SUM(attempts) AS BIGINT) AS attempts,
           COUNT(*) FILTER (WHERE passed) AS passed_courses,
           COUNT(*) FILTER (WHERE NOT passed AND graded > 0) AS failed_courses
    FROM pc GROUP BY ALL
)
SELECT pt.student_id, pt.term, pt.courses, pt.attempts, pt.passed_courses, pt.failed_courses,
       CAST(SUM(COALESCE(fp.new_passes, 0)) OVER (PARTITION BY pt.student_id ORDER BY pt.term
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_passed
FROM pt LEFT JOIN fp ON fp.student_id = pt.student_id AND fp.term = pt.term
