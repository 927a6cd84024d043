SELECT DISTINCT student_id, upper(regexp_replace(course_id, '^\s+|\s+$', '', 'g')) AS course_id,
       grade, term, recorded_at
FROM enrolment
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND grade IS NOT NULL AND grade BETWEEN 0 AND 10
