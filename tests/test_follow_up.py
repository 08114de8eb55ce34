"""Reports that follow students over time, on hand-worked rows (all values are made up)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from padron import jobs
from padron.operators.aggregates import collect_in_order, pages_in_order
from padron.plans import cleaning, consolidate, identities
from rows import enrolments, students


def test_arrays_and_pages_across_stretches(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["hot"] * 8 + ["a", "b", None]), i, f"v{i}") for i in range(700)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v string").repartition(5)
    want = {k: [v for key, _, v in rows if key == k] for k in ("hot", "a", "b", None)}
    arrays = collect_in_order(df, "k", "pos", ["v"], "vs", stretch=50, totals={"n": (F.count(F.lit(1)), F.sum)}).collect()
    assert {r.k: [x.v for x in r.vs] for r in arrays} == want and {r.k: r.n for r in arrays} == {k: len(v) for k, v in want.items()}
    pages = pages_in_order(df, "k", "pos", ["v"], "vs", 40, stretch=50).collect()
    assert {(r.k, r.pagina): [x.v for x in r.vs] for r in pages} == {
        (k, i // 40 + 1): v[i : i + 40] for k, v in want.items() for i in range(0, len(v), 40)
    }
    assert all(r.paginas == math.ceil(len(want[r.k]) / 40) for r in pages)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_most_keys_are_shuffled_once_for_pages(spark):
    rows = spark.range(2000).selectExpr("cast(id % 100 AS string) AS k", "id AS pos", "cast(id AS string) AS v")
    pages = pages_in_order(rows, "k", "pos", ["v"], "vs", 7)
    usual = [line for line in plan_of(pages).splitlines() if line.startswith("   :")]
    assert sum("REPARTITION_BY_COL" in line for line in usual) == 1
    assert pages.count() == 300 and {len(r.vs) for r in pages.collect()} == {6, 7}


def test_a_frequent_enrolment_key_is_split(spark):
    s = cleaning.clean_students(students(spark, [(f"A{i}",) for i in range(300)]))
    e = cleaning.clean_enrolments(enrolments(spark, [("A7" if i % 4 else f"A{i % 200}", str(i), "On", "M") for i in range(20_000)]))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        out = consolidate.student_enrolment_fanout(s, e, stretch=500)
        tasks = [r["count"] for r in out.where("id_alumno = 'A7'").groupBy(F.spark_partition_id()).count().collect()]
        rows = {r.id_alumno: r["count"] for r in out.groupBy("id_alumno").count().collect()}
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(tasks) == 15_000 and max(tasks) < 6_000
    assert rows["A7"] == 15_000 and rows["A299"] == 1 and len(rows) == 300


def test_identities_follow_long_chains(spark):
    chain = [(f"K{i // 2}" if i % 2 else f"k{i // 2}", f"N{(i + 1) // 2}", "X", "7", "", "2010-1-1") for i in range(40)]
    others = [("", "José", "Díaz  Gil", "7", "", "2011-2-3"), ("B1", "José", "díaz gil", "7", "", "2011-02-03"),
              ("B2", "Jose", "Díaz Gil", "7", "", "2011-2-3"), ("B3", "", "Z", "7", "", "2011-2-3"), ("B4", "", "Z", "7", "", "2011-2-3")]
    out = identities.student_identities(cleaning.clean_students(students(spark, chain + others))).orderBy("src_pos").collect()
    assert [(r.persona_id, r.registros) for r in out] == [(0, 40)] * 40 + [(40, 2), (40, 2), (42, 1), (43, 1), (44, 1)]


@pytest.mark.parametrize("name", ["daily_run_monitor"])
def test_ledger_is_a_table(spark, scratch, name):
    getattr(jobs, name)(spark, data_dir("sf0.001"), root=scratch).collect()
    assert spark.catalog.getTable("etl_monitor").tableType in ("EXTERNAL", "MANAGED")
    assert spark.sql("SELECT count(*), count(DISTINCT run_id) FROM etl_monitor").first()[0] > 0
