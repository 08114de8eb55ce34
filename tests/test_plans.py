"""Physical plans: no Python in the relational jobs, partial aggregation, pruned scans."""

import pytest

from conftest import data_dir
from padron import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["student_summary", "student_report", "subject_report", "student_documents", "clean_students", "clean_grades",
     "scan_csv_strings", "scan_json_records", "scan_text_blocks", "run_history_from_log", "run_ledger_upsert"],
)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_grade_statistics_aggregate_before_the_shuffle(spark):
    df = jobs.student_summary(spark, data_dir("sf0.001"))
    formatted = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in formatted or "partial_sum" in formatted
    assert "Window" not in formatted


def test_scans_read_only_needed_columns(spark):
    df = jobs.subject_report(spark, data_dir("sf0.001"))
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert scans and all("src_file" not in line and "periodo" not in line for line in scans)


BATCH_JOBS = [
    "clean_students", "clean_grades", "clean_enrolments", "student_summary", "student_report", "subject_report",
    "band_distribution", "orphan_grades", "students_without_grades", "student_enrolment_fanout",
    "student_grade_stats_join", "student_enrolment_grade_join", "nest_grades_per_student", "first_enrolment_per_student",
    "grade_mean_min_max", "pass_fail_counts", "distinct_students_per_subject", "approx_distinct_students_per_subject",
    "pass_rate_per_subject", "collect_grades_ordered", "round_half_up_means", "classify_bands", "dedup_keep_first",
    "student_documents", "documents_as_json_text", "grade_quality_counts", "student_quality_counts",
    "run_history_from_log", "parsed_log_lines", "scan_csv_strings", "scan_json_records", "scan_text_blocks",
    "subject_report_per_campus", "grade_bands_per_term", "late_files",
]


def _bracket_groups(text: str) -> int:
    """Top-level [...] groups in a plan node's argument text."""
    depth, groups = 0, 0
    for ch in text:
        if ch in "[(":
            if depth == 0 and ch == "[":
                groups += 1
            depth += 1
        elif ch in ")]":
            depth -= 1
    return groups


def unpartitioned_windows(df) -> list[str]:
    """Window operators without partition keys (printed as [exprs], [order]): all rows in one task."""
    lines = [line for line in plan_text(df).splitlines() if "Window [" in line]
    return [line for line in lines if _bracket_groups(line.split("Window ", 1)[1]) < 3]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_window_over_all_rows(spark, name):
    assert unpartitioned_windows(getattr(jobs, name)(spark, data_dir("sf0.001"))) == []
