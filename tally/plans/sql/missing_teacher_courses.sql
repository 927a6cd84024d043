WITH s AS (
    SELECT DISTINCT course_id FROM teaching WHERE teacher_id = 'P0000001'
), passed AS (
    SELECT student_id, course_id FROM enrolment WHERE grade >= 6
), cands AS (
    SELECT DISTINCT p.student_id FROM passed p JOIN s ON s.course_id = p.course_id
)
SELECT DISTINCT c.student_id, s.course_id
FROM cands c CROSS JOIN s
WHERE NOT EXISTS (SELECT 1 FROM passed p WHERE p.student_id = c.student_id AND p.course_id = s.course_id)
