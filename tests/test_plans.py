"""Physical plans: built-in expressions only, pushed filters, broadcast dimensions, top-k."""
from fluwatch.plans import warehouse_jobs
from fluwatch.plans.curated import curated_flu, curated_hospital

from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_is_jvm_only_and_pushes_the_snapshot_filter(spark):
    root = data_dir("sf0.01")
    for df in (curated_flu(spark, root), curated_hospital(spark, root)):
        text = plan(df)
        assert "PythonEval" not in text and "ArrowEval" not in text and "PythonUDF" not in text
        assert "PushedFilters: [IsNotNull(file_id), EqualTo(file_id," in df._jdf.queryExecution().executedPlan().toString() or "EqualTo(file_id" in text
        assert text.count("Exchange hashpartitioning") == 1 and text.count("Exchange") == 1


def test_scan_reads_only_needed_columns(spark):
    df = curated_hospital(spark, data_dir("sf0.01"))
    text = plan(df)
    assert "inpatient_beds_used_covid" not in text.split("ReadSchema")[1].split("\n")[0]


def test_fact_build_broadcasts_dimensions(spark):
    df = warehouse_jobs.build_fact_hospital(spark, data_dir("sf0.01"))
    df.collect()
    text = plan(df).split("== Initial Plan ==")[0]  # the plan that ran, after adaptive changes
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_keep_last_combines_before_the_shuffle(spark):
    # One key holding a third of the lines is reduced inside each task before
    # the exchange, so no task receives the whole key.
    from fluwatch.operators.curate import curate_hospital

    from feeds import hospital

    rows = [{"seq": i, "state": "KX" if i % 3 == 0 else f"S{i % 50}", "date": "2024-01-01" if i % 3 == 0 else f"2024-01-{1 + i % 28:02d}",
             "inpatient_beds": "10"} for i in range(3000)]
    df = curate_hospital(hospital(spark, rows).repartition(6))
    text = plan(df)
    exchange = text.index("Exchange hashpartitioning")
    assert "partial_max_by" in text[exchange:]
    assert sum(1 for r in df.collect() if r.state == "KX") == 1
