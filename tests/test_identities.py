"""The master patient index against hand-worked persons and a union-find over made-up records."""

from __future__ import annotations

import random

import pytest

from linewise.operators.graph import ConvergenceError
from linewise.plans.identities import patient_master_index


def lines_of(spark, records):
    rows = [("a.csv", 1, "patient_id,name,dob,phone,email,ssn,gender,disease,weight")]
    rows += [("a.csv", i, line) for i, line in enumerate(records, 2)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def index_of(spark, records, **options):
    rows = patient_master_index(lines_of(spark, records), **options).collect()
    assert len({r.patient_id for r in rows}) == len(rows)
    return {r.patient_id: (r.person_id, r.n_patient_ids) for r in rows}


def test_chains_of_matches_are_one_person(spark):
    # Made-up patients: p9 and p5 share a number, p5 and p10 a name and birth date.
    got = index_of(spark, [
        "p9,Ann Lee,1990-01-01,,,900-1,F,,", "p5, ann LEE ,1991-02-02,,,900-1,F,,", "p10,Ann Lee,1991-02-02,,,,F,,",
        "p7,Ann Lee,,,,,F,,", "p8,,1990-01-01,,,,F,,", "p8,,1990-01-01,,,,F,,", "p6,   ,1990-01-01,,,,F,,",
        ",Ann Lee,1990-01-01,,,900-1,F,,", "p4,Lee, Ann,1990-01-01,,,900-1,F,,", "p3,cut", ""])
    assert got == {"p9": ("p10", 3), "p5": ("p10", 3), "p10": ("p10", 3), "p7": ("p7", 1), "p8": ("p8", 1), "p6": ("p6", 1)}


def test_matches_union_find(spark):
    draw = random.Random(5)
    records = [(f"é{draw.randrange(150)}", draw.choice("abcdefgh"), str(draw.randrange(60)), draw.choice(["", "", str(draw.randrange(90))]))
               for _ in range(220)]
    person = {r[0]: r[0] for r in records}

    def find(x):
        while person[x] != x:
            x = person[x]
        return x

    for i, a in enumerate(records):
        for b in records[:i]:
            if (a[3] and a[3] == b[3]) or a[1:3] == b[1:3]:
                x, y = sorted((find(a[0]), find(b[0])), key=str.encode)
                person[y] = x
    roots = [find(x) for x in person]
    expected = {x: (find(x), roots.count(find(x))) for x in person}
    assert index_of(spark, [f"{i},{n},{d},,,{s},,," for i, n, d, s in records]) == expected


def test_no_records_and_round_limit(spark):
    assert index_of(spark, []) == {}
    chain = [f"p{i},n{i // 2},d,,,{(i + 1) // 2},,," for i in range(40)]
    with pytest.raises(ConvergenceError):
        index_of(spark, chain, max_rounds=0)
