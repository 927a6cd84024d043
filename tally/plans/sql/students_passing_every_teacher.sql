WITH req AS (SELECT DISTINCT teacher_id, course_id FROM teaching),
passed AS (SELECT DISTINCT student_id, course_id FROM enrolment WHERE grade >= 6 AND student_id IS NOT NULL)
SELECT r.teacher_id, p.student_id
FROM req r JOIN passed p ON p.course_id = r.course_id
GROUP BY r.teacher_id, p.student_id
HAVING COUNT(*) = (SELECT COUNT(*) FROM req r2 WHERE r2.teacher_id = r.teacher_id)
