"""Physical plans have the shape the jobs are designed for, and the jobs'
results obey their laws on the real tables."""

import re

from pyspark.sql import functions as F

from contrail.plans import flights


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_input_is_one_pruned_scan(spark, sf001):
    df = flights.prepare_model_input(spark, sf001)
    plan = executed_plan(df)
    # the only exchanges allowed are broadcasts of the fixed time domains
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"] * plan.count("Exchange")
    assert "hashpartitioning" not in plan and "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters" in formatted and "IsNotNull(ArrDelay)" in formatted
    read_schema = [line for line in formatted.splitlines() if "ReadSchema" in line][0]
    fields = set(re.findall(r"(\w+):", read_schema.split("struct<", 1)[1]))
    assert not fields & {"ArrTime", "AirTime", "CarrierDelay", "Year", "TaxiIn"}
    assert {"DepTime", "ArrDelay", "Month"} <= fields


def test_encoding_lookups_are_broadcast(spark, sf001):
    df = flights.target_encoding_apply(spark, sf001)
    plan = executed_plan(df)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_split_laws(spark, sf001):
    keyed = flights.keyed_input(spark, sf001)
    per_record = keyed.groupBy("record_id").agg(F.countDistinct("sample").alias("k"))
    assert per_record.where("k > 1").count() == 0
    shares = {r.sample: r.n for r in keyed.groupBy("sample").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(shares.values())
    assert abs(shares["Training"] / total - 0.6) < 0.03
    rnd = flights.split_random(spark, sf001)
    assert rnd.count() == flights.prepare_model_input(spark, sf001).count()


def test_apply_keeps_row_count(spark, sf001):
    assert flights.target_encoding_apply(spark, sf001).count() == flights.prepare_model_input(spark, sf001).count()


def test_funnel_never_rises(spark, sf001):
    rows = sorted(flights.cleaning_funnel(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.step for r in rows] == ["input", "labelled", "operated", "in_range", "complete", "valid_clock", "valid_date"]
    assert all(a.rows >= b.rows for a, b in zip(rows, rows[1:]))
    assert rows[-1].rows == flights.prepare_model_input(spark, sf001).count()


def test_fitted_parameters_ignore_holdout(spark, sf001):
    params = {(r.stage, r.name): r.value for r in flights.fitted_parameters(spark, sf001).collect()}
    assert len(params) == 4 + 11 + 12
    medians = {r.column: r.median for r in flights.impute_median(spark, sf001).collect()}
    for c, v in medians.items():
        assert params[("median", c)] == v


def test_quantiles_within_label_range(spark, sf001):
    rows = flights.delay_quantiles_by_origin(spark, sf001).collect()
    assert all(-20 <= r.p50 <= 80 and -20 <= r.p90 <= 80 for r in rows)
    assert sum(r.flights for r in rows) == flights.prepare_model_input(spark, sf001).count()


def test_ingest_rerun_adds_nothing(spark, sf001, tmp_path):
    from contrail.plans.ingest import ingest_lines, read_ingested
    from contrail.session import read_table

    lines = read_table(spark, sf001, "feed_lines")
    table, quarantine, log = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "log")
    first = ingest_lines(lines, table, quarantine, log)
    n = read_ingested(spark, table, log).count()
    second = ingest_lines(lines, table, quarantine, log)
    assert second.count() == 0
    assert read_ingested(spark, table, log).count() == n
    assert first.where("status = 'schema_mismatch'").count() == spark.read.parquet(quarantine).select("file_name").distinct().count()


def test_ingest_repeats_a_run_that_stopped_before_its_log(spark, sf001, tmp_path):
    from contrail.plans.ingest import _write_batch, ingest_lines, read_ingested
    from contrail.session import read_table
    from contrail.sources import feed_lines as fl

    lines = read_table(spark, sf001, "feed_lines")
    table, quarantine, log = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "log")
    # A run that wrote part of its rows and stopped before recording its files.
    _write_batch(fl.accepted_rows(lines).limit(100), table, 0)
    ingest_lines(lines, table, quarantine, log)
    got = read_ingested(spark, table, log)
    want = fl.accepted_rows(lines)
    assert got.count() == want.count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()
