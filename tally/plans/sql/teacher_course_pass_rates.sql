WITH pairs AS (SELECT DISTINCT teacher_id, course_id FROM teaching WHERE course_id IS NOT NULL)
SELECT p.teacher_id, p.course_id,
       COUNT(DISTINCT e.student_id) AS students,
       COUNT(DISTINCT e.student_id) FILTER (WHERE e.grade >= 6) AS passed,
       CASE WHEN COUNT(DISTINCT e.student_id) = 0 THEN NULL
            ELSE CAST(COUNT(DISTINCT e.student_id) FILTER (WHERE e.grade >= 6) AS DOUBLE) / COUNT(DISTINCT e.student_id) END AS pass_rate
FROM pairs p LEFT JOIN enrolment e ON e.course_id = p.course_id
GROUP BY p.teacher_id, p.course_id
