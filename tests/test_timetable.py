import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tally.plans.school import exam_timetable


@pytest.mark.parametrize("folder, slots", [("sf0.01", 10), ("odd", 3), ("odd", 1)])
def test_no_single_move_saves_a_clash(spark, data_dir, folder, slots):
    path = os.path.join(data_dir, folder)
    sits = defaultdict(set)
    for r in spark.read.parquet(f"{path}/enrolment.parquet").where("student_id IS NOT NULL").collect():
        sits[r.term, r.student_id].add(r.course_id.strip().upper())
    students = Counter((term, c) for (term, _), courses in sits.items() for c in courses)
    shared = Counter((term, *pair) for (term, _), courses in sits.items() for a, b in combinations(sorted(courses), 2) for pair in ((a, b), (b, a)))
    rows = exam_timetable(spark, path, slots=slots).collect()
    slot = {(r.term, r.course_id): r.slot for r in rows}
    assert len(rows) == len(slot) and slot.keys() == students.keys() and set(slot.values()) <= set(range(1, slots + 1))
    load = Counter()
    for (term, a, b), n in shared.items():
        load[term, a, slot[term, b]] += n
    for r in rows:
        assert (r.students, r.clashes) == (students[r.term, r.course_id], load[r.term, r.course_id, r.slot])
        assert r.clashes <= min(load[r.term, r.course_id, s] for s in range(1, slots + 1))
