WITH e AS (
    SELECT DISTINCT * FROM enrolment WHERE student_id IS NOT NULL AND course_id IS NOT NULL
), n AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id, course_id ORDER BY recorded_at, term, grade) AS attempt FROM e
)
SELECT f.student_id, f.course_id, f.term, f.recorded_at, f.grade,
       MIN(p.attempt) IS NOT NULL AS passed_later,
       CAST(MIN(p.attempt) - f.attempt AS INTEGER) AS attempts_to_pass
FROM n f LEFT JOIN n p ON p.student_id = f.student_id AND p.course_id = f.course_id
                      AND p.grade >= 6 AND p.attempt > f.attempt
WHERE f.grade < 6
GROUP BY f.student_id, f.course_id, f.term, f.recorded_at, f.grade, f.attempt
