"""School reports: grades, pass rates and relational division over teaching."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.division import divide, divide_by_difference, missing_pairs
from tally.sources.tables import TablesLike, open_tables

DEFAULT_TEACHER = "P0000001"
PASS_MARK = 6


def _passes(t, pass_mark: int) -> DataFrame:
    """(student_id, course_id) of passing enrolment rows; NULL grades never pass."""
    return (t["enrolment"].where(F.col("grade") >= F.lit(pass_mark))
            .select("student_id", "course_id"))


def _teacher_courses(t, teacher_id: str | None) -> DataFrame:
    teaching = t["teaching"].select("teacher_id", "course_id")
    if teacher_id is not None:
        teaching = teaching.where(F.col("teacher_id") == F.lit(teacher_id))
    return teaching


def students_passing_all_teacher_courses(spark: SparkSession, tables: TablesLike,
                                         teacher_id: str = DEFAULT_TEACHER,
                                         pass_mark: int = PASS_MARK) -> DataFrame:
    """Students who passed every course the teacher gives (division by counting).

    Courses match exactly (case and blanks matter); one passing attempt is
    enough and the student need not have been in the teacher's group.  A
    NULL course in the teacher's list can never be met; an unknown teacher
    or one without courses gives no rows.
    """
    t = open_tables(spark, tables)
    return divide(_passes(t, pass_mark), _teacher_courses(t, teacher_id), "student_id",
                  "course_id", groups="teacher_id").select("student_id")


def students_passing_all_by_difference(spark: SparkSession, tables: TablesLike,
                                       teacher_id: str = DEFAULT_TEACHER,
                                       pass_mark: int = PASS_MARK) -> DataFrame:
    """The same students as :func:`students_passing_all_teacher_courses`, by double negation.

    Candidates minus candidates with a missing (student, course) pair.  Kept
    as the set-difference formulation of the same division; its cost grows
    with candidates times the teacher's courses.
    """
    t = open_tables(spark, tables)
    return divide_by_difference(_passes(t, pass_mark), _teacher_courses(t, teacher_id),
                                "student_id", "course_id", groups="teacher_id").select("student_id")


def missing_teacher_courses(spark: SparkSession, tables: TablesLike,
                            teacher_id: str = DEFAULT_TEACHER,
                            pass_mark: int = PASS_MARK) -> DataFrame:
    """For each candidate student, the teacher's courses not yet passed.

    A candidate (NULL included) has passed at least one of the courses.
    """
    t = open_tables(spark, tables)
    return missing_pairs(_passes(t, pass_mark), _teacher_courses(t, teacher_id), "student_id",
                         "course_id", groups="teacher_id").select("student_id", "course_id")


def students_passing_every_teacher(spark: SparkSession, tables: TablesLike,
                                   pass_mark: int = PASS_MARK) -> DataFrame:
    """For every teacher at once, the students who passed all of that teacher's courses."""
    t = open_tables(spark, tables)
    return divide(_passes(t, pass_mark), _teacher_courses(t, None), "student_id", "course_id",
                  groups="teacher_id").select("teacher_id", "student_id")


def student_best_grades(spark: SparkSession, tables: TablesLike,
                        pass_mark: int = PASS_MARK) -> DataFrame:
    """Per student and course: attempts, best grade and whether it is passed."""
    t = open_tables(spark, tables)
    rows = (t["enrolment"].where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
            .distinct())
    per = rows.groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("grade").alias("best_grade"))
    return per.select("student_id", "course_id", "attempts", "best_grade",
                      F.coalesce(F.col("best_grade") >= F.lit(pass_mark), F.lit(False))
                      .alias("passed"))


def course_grade_summary(spark: SparkSession, tables: TablesLike,
                         pass_mark: int = PASS_MARK) -> DataFrame:
    """Per course: attempts, distinct students, distinct passing students, best grade."""
    t = open_tables(spark, tables)
    rows = t["enrolment"].where(F.col("course_id").isNotNull()).distinct()
    # One row per (course, student) first - NULL students form their own
    # group - so the per-course counts need no distinct aggregate.
    per_student = rows.groupBy("course_id", "student_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("grade").alias("best"))
    return per_student.groupBy("course_id").agg(
        F.sum("n").alias("attempts"),
        F.count("student_id").alias("students"),
        F.count(F.when(F.col("best") >= F.lit(pass_mark), F.col("student_id"))).alias("passed"),
        F.max("best").alias("best_grade"))


def teacher_course_pass_rates(spark: SparkSession, tables: TablesLike,
                              pass_mark: int = PASS_MARK) -> DataFrame:
    """For each (teacher, course) taught: students who tried it, passed it, and the rate.

    Enrolments are summarised per course once and then joined to the
    teaching pairs, so a course taught by many teachers is not re-scanned.
    """
    t = open_tables(spark, tables)
    pairs = (t["teaching"].where(F.col("course_id").isNotNull())
             .select("teacher_id", "course_id").distinct())
    per_student = (t["enrolment"].where(F.col("student_id").isNotNull())
                   .groupBy("course_id", "student_id")
                   .agg(F.max(F.coalesce(F.col("grade") >= F.lit(pass_mark), F.lit(False)))
                        .alias("__passed")))
    per_course = per_student.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.count(F.when(F.col("__passed"), F.lit(1))).alias("passed"))
    out = pairs.join(per_course, "course_id", "left")
    students = F.coalesce(F.col("students"), F.lit(0).cast("long"))
    passed = F.coalesce(F.col("passed"), F.lit(0).cast("long"))
    rate = F.when(students == 0, F.lit(None)).otherwise(passed.cast("double") / students.cast("double"))
    return out.select("teacher_id", "course_id", students.alias("students"),
                      passed.alias("passed"), rate.cast(T.DoubleType()).alias("pass_rate"))


def course_retake_outcomes(spark: SparkSession, tables: TablesLike,
                           pass_mark: int = PASS_MARK) -> DataFrame:
    """For each failed attempt, whether and how many attempts later the course was passed.

    Attempts are a student's rows for one exact course, ordered by
    ``recorded_at``; failed means a grade below the pass mark (NULL grades
    are neither).  ``passed_later`` tells whether a later attempt passed,
    ``attempts_to_pass`` how many attempts after the failed one the first
    later pass came (NULL if none).  Rows without a student or course are
    ignored; exact repeats count once.
    """
    t = open_tables(spark, tables)
    e = (t["enrolment"].where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
         .distinct())
    w = Window.partitionBy("student_id", "course_id").orderBy("recorded_at", "term", "grade")
    after = w.rowsBetween(1, Window.unboundedFollowing)
    numbered = e.withColumn("attempt", F.row_number().over(w))
    # The first passing attempt after each row, from one ordered pass over
    # the student's attempts at the course (no pairing of attempts).
    numbered = numbered.withColumn(
        "first_pass", F.min(F.when(F.col("grade") >= F.lit(pass_mark), F.col("attempt"))).over(after))
    failed = numbered.where(F.col("grade") < F.lit(pass_mark))
    return failed.select("student_id", "course_id", "term", "recorded_at", "grade",
                         F.col("first_pass").isNotNull().alias("passed_later"),
                         (F.col("first_pass") - F.col("attempt")).cast("int").alias("attempts_to_pass"))


def enrolment_term_load(spark: SparkSession, tables: TablesLike,
                        pass_mark: int = PASS_MARK) -> DataFrame:
    """Per student and term: courses taken, passed and failed, and courses passed so far.

    Rows without a student or course are ignored; exact repeats count once.
    ``passed_courses`` are the term's courses with a passing grade,
    ``failed_courses`` those with grades but none passing.
    ``cumulative_passed`` counts the distinct courses passed up to and
    including the term: each course counts in the term of its first pass,
    so a course passed again later is not counted twice.  The running total
    is a window over the student's few term rows.
    """
    t = open_tables(spark, tables)
    e = (t["enrolment"].where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
         .distinct())
    passing = F.col("grade") >= F.lit(pass_mark)
    per_course = e.groupBy("student_id", "term", "course_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.coalesce(passing, F.lit(False))).alias("passed"),
        F.count("grade").alias("graded"))
    first_pass = (e.where(passing).groupBy("student_id", "course_id")
                  .agg(F.min("term").alias("term"))
                  .groupBy("student_id", "term").agg(F.count(F.lit(1)).alias("new_passes")))
    per_term = per_course.groupBy("student_id", "term").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("attempts").alias("attempts"),
        F.count(F.when(F.col("passed"), F.lit(1))).alias("passed_courses"),
        F.count(F.when(~F.col("passed") & (F.col("graded") > 0), F.lit(1))).alias("failed_courses"))
    so_far = Window.partitionBy("student_id").orderBy("term").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = per_term.join(first_pass, ["student_id", "term"], "left")
    return out.select(
        "student_id", "term", "courses", "attempts", "passed_courses", "failed_courses",
        F.sum(F.coalesce(F.col("new_passes"), F.lit(0))).over(so_far).cast("long")
        .alias("cumulative_passed"))


def teacher_group_results(spark: SparkSession, tables: TablesLike, pass_mark: int = PASS_MARK) -> DataFrame:
    """Per teacher, term and group: students enrolled in the group's course that term, and how many passed.

    Enrolments name no group, so groups of the same course and term show the
    same figures.  Groups without students give 0 and 0.
    """
    t = open_tables(spark, tables)
    passed = F.coalesce(F.col("grade") >= F.lit(pass_mark), F.lit(False)).cast("int")
    students = (t["enrolment"].where(F.col("student_id").isNotNull())
                .groupBy("course_id", "term", "student_id").agg(F.max(passed).alias("passed")))
    results = students.groupBy("course_id", "term").agg(
        F.count(F.lit(1)).alias("students"), F.sum("passed").alias("passed"))
    groups = (t["teaching"].where(F.col("course_id").isNotNull())
              .select("teacher_id", "term", "group_code", "course_id").distinct())
    return groups.join(results, ["course_id", "term"], "left").select(
        "teacher_id", "term", "group_code", "course_id",
        F.coalesce("students", F.lit(0)).alias("students"), F.coalesce("passed", F.lit(0)).alias("passed"))


def course_preparation_effect(spark: SparkSession, tables: TablesLike, pass_mark: int = PASS_MARK) -> DataFrame:
    """For every two courses: do students who passed the one beforehand do better at their first try of the other?

    A first try is a student's earliest term with a grade in the course, and
    succeeds when its best grade reaches ``pass_mark``.  A student is prepared by
    a course passed in a term before that.  All others who tried are the
    comparison.  Codes are compared without surrounding white space and in upper
    case; rows without student or grade don't count.

    Attempts are folded to one row per student and course first, and courses are
    paired within a student, so no two students ever meet.
    """
    t = open_tables(spark, tables)
    attempts = (t["enrolment"].where("student_id IS NOT NULL AND grade IS NOT NULL")
                .select("student_id", F.upper(F.regexp_replace("course_id", r"^\s+|\s+$", "")).alias("course"), "term", "grade"))
    tries = (attempts.groupBy("student_id", "course")
             .agg(F.min(F.struct("term", (-F.col("grade")).alias("worse"))).alias("first"), F.min(F.when(F.col("grade") >= pass_mark, F.col("term"))).alias("passed_in"))
             .select("student_id", "course", F.col("first.term").alias("tried_in"), (-F.col("first.worse") >= pass_mark).alias("succeeded"), "passed_in"))
    pair = """inline(flatten(transform(courses, b -> transform(filter(courses, a -> a.passed_in < b.tried_in AND a.course <> b.course),
              a -> struct(a.course AS earlier_course, b.course AS later_course, b.succeeded AS succeeded)))))"""
    prepared = (tries.groupBy("student_id").agg(F.collect_list(F.struct("course", "tried_in", "succeeded", "passed_in")).alias("courses"))
                .selectExpr(pair).groupBy("earlier_course", "later_course")
                .agg(F.count("*").alias("prepared"), F.count_if("succeeded").alias("prepared_passed")))
    totals = tries.groupBy(F.col("course").alias("later_course")).agg(F.count("*").alias("tried"), F.count_if("succeeded").alias("passed"))
    others = F.col("tried") - F.col("prepared")
    return (prepared.join(totals, "later_course")
            .select("earlier_course", "later_course", "prepared", "prepared_passed", others.alias("others"),
                    (F.col("passed") - F.col("prepared_passed")).alias("others_passed"))
            .withColumns({"prepared_rate": F.col("prepared_passed") / F.col("prepared"),
                          "others_rate": F.col("others_passed") / F.nullif("others", F.lit(0))}))


def _course_effects(courses: list[str], off: np.ndarray, weight: np.ndarray, pairs: list) -> tuple[np.ndarray, np.ndarray]:
    """Each course's number and the first course that it is linked to.

    With the students' numbers solved for, least squares leaves one equation for
    each course: its grades, less what its students' other grades explain.
    """
    at = {course: i for i, course in enumerate(courses)}
    matrix, group = np.diag(weight.astype(float)), np.arange(len(courses))
    for a, b, shared in pairs:
        i, j = at[a], at[b]
        matrix[i, j] -= shared
        if i != j:
            matrix[j, i] -= shared
        if group[i] != group[j]:
            group[group == max(group[i], group[j])] = min(group[i], group[j])
    # Only differences within a group are determined; its numbers shall add up to 0.
    return np.linalg.solve(matrix + (group[:, None] == group), off), group


def course_difficulty(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Mean grade per course, as given and adjusted for how its students do elsewhere.

    Every grade is taken as a student's number plus a course's number, chosen by
    least squares over all grades.  Courses compare within a ``linked_group``:
    those that share students, directly or through others, named by the first.
    Over a group's grades, adjusted and given grades have the same mean.  Codes are
    compared without surrounding white space and in upper case, and rows that are
    then equal count once; retakes count each.

    Spark folds the students away: what reaches the driver is one number for every
    two courses that share students, however many students there are.
    """
    t = open_tables(spark, tables)
    rows = (t["enrolment"].where("student_id IS NOT NULL AND grade IS NOT NULL")
            .withColumn("course_id", F.upper(F.regexp_replace("course_id", r"^\s+|\s+$", ""))).distinct())
    own = rows.groupBy("student_id", "course_id").agg(F.count("*").alias("n"), F.sum("grade").alias("points"))
    students = (own.groupBy("student_id").agg(F.collect_list(F.struct("course_id", "n", "points")).alias("courses"), F.sum("n").alias("all"), F.sum("points").alias("all_points")))
    each = students.select("all", "all_points", "courses", F.inline("courses"))
    stats = (each.groupBy("course_id").agg(F.count("*").alias("students"), F.sum("n").alias("grades"), (F.sum("points") / F.sum("n")).alias("mean_grade"),
                                           F.sum(F.col("points") - F.col("n") * F.col("all_points") / F.col("all")).alias("off")).orderBy("course_id").collect())
    schema = "course_id string, linked_group string, students bigint, grades bigint, mean_grade double, adjusted_grade double"
    if not stats:
        return spark.createDataFrame([], schema)
    other = F.explode(F.filter("courses", lambda c: c["course_id"] >= F.col("course_id"))).alias("other")
    pairs = (each.select("course_id", "n", "all", other).groupBy("course_id", "other.course_id")
             .agg(F.sum(F.col("n") * F.col("other.n") / F.col("all"))).collect())
    courses = [r["course_id"] for r in stats]
    weight, mean, off = (np.array([r[c] for r in stats], float) for c in ("grades", "mean_grade", "off"))
    number, group = _course_effects(courses, off, weight, pairs)
    level = np.bincount(group, weight * (mean - number), len(courses)) / np.maximum(np.bincount(group, weight, len(courses)), 1)
    return spark.createDataFrame([(r["course_id"], courses[g], r["students"], r["grades"], r["mean_grade"], float(x))
                                  for r, g, x in zip(stats, group, number + level[group])], schema)


def _spread_exams(shared: np.ndarray, slots: int) -> np.ndarray:
    """A slot from 0 for each course, such that no single move saves a clash.

    ``shared`` has the students that two courses share, 0 for a course with itself.
    The largest courses choose first; then courses move, the most useful move first.
    """
    slot, load = np.full(len(shared), -1), np.zeros((len(shared), slots), np.int64)
    for course in np.argsort(-shared.sum(axis=1), kind="stable"):
        slot[course] = load[course].argmin()
        load[:, slot[course]] += shared[course]
    every = np.arange(len(shared))
    while len(shared):
        saved = load[every, slot] - load.min(axis=1)
        course = saved.argmax()
        if not saved[course]:
            break
        load[:, slot[course]] -= shared[course]
        slot[course] = load[course].argmin()
        load[:, slot[course]] += shared[course]
    return slot


def exam_timetable(spark: SparkSession, tables: TablesLike, slots: int = 10) -> DataFrame:
    """An exam slot for every course of a term, so that few students have two exams at once.

    Who has a row for a course in a term sits its exam then.  ``clashes`` counts the
    students of the course who also sit another one in its slot, once for each such
    course.  No course could be moved alone to save a clash.  Codes are compared
    without surrounding white space and in upper case.

    Enrolments are folded to how many students every two courses of a term share,
    so a term's timetable is made from its courses, not from its students.
    """
    t = open_tables(spark, tables)
    seats = (t["enrolment"].where("student_id IS NOT NULL")
             .select("term", "student_id", F.upper(F.regexp_replace("course_id", r"^\s+|\s+$", "")).alias("course")))
    both = (seats.groupBy("term", "student_id").agg(F.collect_set("course").alias("courses"))
            .select("term", F.explode("courses").alias("course_id"), "courses").select("term", "course_id", F.explode("courses").alias("other"))
            .groupBy("term", "course_id", "other").agg(F.count("*").alias("students")))

    def plan(pairs: pd.DataFrame) -> pd.DataFrame:
        courses, row = np.unique(pairs["course_id"].to_numpy(str), return_inverse=True)
        shared = np.zeros((len(courses), len(courses)), np.int64)
        shared[row, np.searchsorted(courses, pairs["other"].to_numpy(str))] = pairs["students"]
        students = shared.diagonal().copy()
        np.fill_diagonal(shared, 0)
        slot = _spread_exams(shared, slots)
        clashes = (shared * (slot[:, None] == slot)).sum(axis=1)
        return pd.DataFrame({"term": pairs["term"].iloc[0], "course_id": courses, "slot": slot + 1, "students": students, "clashes": clashes})

    return both.groupBy("term").applyInPandas(plan, "term string, course_id string, slot int, students bigint, clashes bigint")
