SELECT t.teacher_id, t.term, t.group_code, t.course_id,
       count(DISTINCT e.student_id) AS students,
       count(DISTINCT e.student_id) FILTER (WHERE e.grade >= 6) AS passed
FROM teaching t
LEFT JOIN enrolment e ON e.course_id = t.course_id AND e.term = t.term
WHERE t.course_id IS NOT NULL
GROUP BY ALL
