"""Results that must not depend on files, cores or the kind of cluster."""

import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.ml.delay_model import ForestSettings, fit_delay_model
from contrail.plans import flights
from contrail.plans.flights import keyed_input
from contrail.session import require_local

SMALL = ForestSettings(num_trees=5, max_depth=5)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def test_forest_is_the_same_for_one_file_and_eight(spark, small_dir):
    rows = keyed_input(spark, small_dir).where("sample = 'Training'")
    found = []
    for files in (1, 8):
        path = tempfile.mkdtemp(prefix="contrail-files-") + "/rows"
        rows.repartition(files).write.parquet(path)
        model = fit_delay_model(spark.read.parquet(path), SMALL)
        scored = model.transform(rows).select("record_id", "prediction_rf").distinct().collect()
        found.append({r.record_id: r.prediction_rf for r in scored})
    assert found[0] == found[1]


def test_route_report_covers_every_row(spark, small_dir):
    path = tempfile.mkdtemp(prefix="contrail-model-") + "/model"
    fit_delay_model(keyed_input(spark, small_dir).where("sample = 'Training'"), SMALL).save(path)
    report = flights.delay_by_route_report(spark, small_dir, model_path=path)
    totals = {r.Model: r.rows for r in report.groupBy("Model").agg(F.sum("rows").alias("rows")).collect()}
    assert totals == dict.fromkeys(("Lr", "Rf"), keyed_input(spark, small_dir).count())


def test_clusters_need_a_shared_folder():
    require_local("local[8]")
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            require_local(master)
