SELECT course_id, COUNT(*) AS attempts, COUNT(DISTINCT student_id) AS students,
       COUNT(DISTINCT student_id) FILTER (WHERE grade >= 6) AS passed, MAX(grade) AS best_grade
FROM (SELECT DISTINCT * FROM enrolment WHERE course_id IS NOT NULL)
GROUP BY course_id
