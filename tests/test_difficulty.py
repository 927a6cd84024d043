import random

import numpy as np
import pytest

from tally.plans.school import course_difficulty

SCHEMA = "student_id string, course_id string, grade int, term string"


def test_adjusts_as_least_squares_over_all_grades_does(spark):
    random.seed(3)
    # Grades made up for the test: two groups of courses, retakes, repeated rows and untidy codes.
    rows = [(f"s{s}", f"{'ab'[s % 2]}{random.randint(0, 6)}", min(10, random.randint(0, 6) + s % 5), f"t{k}") for s in range(60) for k in range(random.randint(1, 6))]
    rows += [("s1", " B1\t", 3, "t9"), ("s1", "b1", 3, "t9"), (None, "a1", 9, "t1"), ("s2", "a1", None, "t1"), ("lone", "z", 4, "t1"), rows[0]]
    got = {r.course_id: r for r in course_difficulty(spark, {"enrolment": spark.createDataFrame(rows, SCHEMA).repartition(3)}).collect()}
    grades = sorted({(s, c.strip().upper(), g, t) for s, c, g, t in rows if s and g is not None})
    courses, students = sorted({g[1] for g in grades}), sorted({g[0] for g in grades})
    design = np.zeros((len(grades), len(courses) + len(students)))
    for i, (s, c, *_) in enumerate(grades):
        design[i, courses.index(c)] = design[i, len(courses) + students.index(s)] = 1
    numbers = np.linalg.lstsq(design, np.array([g[2] for g in grades], float), rcond=None)[0]
    assert got.keys() == set(courses)
    for c in courses:
        group = next(x for x in courses if x[0] == c[0])
        level = np.mean([numbers[len(courses) + students.index(g[0])] for g in grades if g[1][0] == c[0]])
        mine = [g for g in grades if g[1] == c]
        assert (got[c].linked_group, got[c].students, got[c].grades) == (group, len({g[0] for g in mine}), len(mine))
        assert got[c].mean_grade == pytest.approx(np.mean([g[2] for g in mine]))
        assert got[c].adjusted_grade == pytest.approx(numbers[courses.index(c)] + level)


def test_no_grades(spark):
    assert course_difficulty(spark, {"enrolment": spark.createDataFrame([], SCHEMA)}).collect() == []
