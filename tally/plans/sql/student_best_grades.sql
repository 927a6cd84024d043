SELECT student_id, course_id, COUNT(*) AS attempts, MAX(grade) AS best_grade,
       COALESCE(MAX(grade) >= 6, false) AS passed
FROM (SELECT DISTINCT * FROM enrolment WHERE student_id IS NOT NULL AND course_id IS NOT NULL)
GROUP BY student_id, course_id
