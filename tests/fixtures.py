"""Hand-sized sales and school tables with ties, NULLs and boundary dates.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

T = dt.datetime


def tables(spark):
    header_schema = ("order_id bigint, order_date timestamp_ntz, buyer_id bigint, seller_id bigint, "
                     "territory_id bigint, subtotal decimal(19,4), status int")
    headers = [
        (1, T(2000, 1, 1), 100, 1, 1, D("300"), 5),
        (2, T(2000, 12, 31, 23, 59, 59), 101, 2, 1, D("200"), 5),
        (3, T(2001, 1, 1), 101, 3, 1, D("100"), 5),
        (4, T(2000, 6, 15), 102, None, 1, D("900"), 5),
        (5, T(1999, 12, 31, 23, 59, 59), 100, 2, 2, D("500"), 5),
        (6, T(2000, 3, 1), 101, None, 2, D("50"), 5),
    ]
    line_schema = ("order_id bigint, line_id bigint, product_id bigint, qty int, "
                   "unit_price decimal(19,4), unit_price_discount decimal(10,4), "
                   "modified_at timestamp_ntz")
    raw = [(1, 1, 3, 10), (1, 2, 1, 20), (2, 1, 3, 10), (2, 3, 9, 5), (3, 3, 4, 5), (3, 4, 3, 1),
           (3, 5, 15, 2), (4, 1, 1, 12), (4, 6, 2, 40), (5, 1, 1, 9), (6, 2, 4, 30)]
    lines = [(o, 10 + i, p, q, D(price), D("0"), T(2002, 1, 1)) for i, (o, p, q, price) in enumerate(raw)]
    # A repeated delivery of line 10 (an exact copy) must not count twice.
    lines.append(lines[0])
    frames = {
        "order_header": spark.createDataFrame(headers, header_schema),
        "order_line": spark.createDataFrame(lines, line_schema),
        "product": spark.createDataFrame(
            [(1, "Road", D("1500"), 10), (2, "Trail", D("2000"), 11), (3, "Lamp", D("1000"), 20),
             (4, "Lamp", D("20"), 20), (5, "Pump", D("30"), 20), (6, "Loose", D("1200"), None)],
            "product_id bigint, name string, list_price decimal(19,4), subcategory_id bigint"),
        "product_subcategory": spark.createDataFrame(
            [(10, 1, "Road bikes"), (11, 1, "Trail bikes"), (20, 2, "Parts")],
            "subcategory_id bigint, category_id bigint, name string"),
        "product_category": spark.createDataFrame(
            [(1, "Cycles"), (2, "Gear"), (3, "Empty")], "category_id bigint, name string"),
        "territory": spark.createDataFrame([(1, "North"), (2, "South")],
                                           "territory_id bigint, name string"),
        "buyer": spark.createDataFrame([(100, 50, 9), (101, None, 8), (102, None, None)],
                                       "buyer_id bigint, store_id bigint, person_id bigint"),
        "store": spark.createDataFrame([(50, "Hub")], "store_id bigint, name string"),
        "seller": spark.createDataFrame([(1,), (2,), (3,)], "seller_id bigint"),
        "person": spark.createDataFrame(
            [(1, "Ana", "Ruiz"), (2, "Bo", "Lin"), (3, "Cy", "Oak"), (8, "Di", None), (9, "Ed", "Fox")],
            "person_id bigint, first_name string, last_name string"),
        "enrolment": spark.createDataFrame(
            [("s1", "A", 6), ("s1", "B", 9), ("s2", "A", 8), ("s2", "A", 7), ("s2", "B", 5),
             ("s3", "A", 4), ("s3", "A", 7), ("s3", "B", 6), ("s3", "C", 10), ("s4", "A", None),
             ("s4", "B", 8), ("s5", "C", 9), (None, "A", 9), (None, "B", 9)],
            "student_id string, course_id string, grade int"),
        "teaching": spark.createDataFrame(
            [("T1", "A"), ("T1", "A"), ("T1", "B"), ("T2", "B"), ("T2", "C"), ("T3", "A"), ("T3", None)],
            "teacher_id string, course_id string"),
    }
    return frames
