"""Saved versions, the choice between them, comparison of inputs, and intervals."""

import math
import tempfile

import pytest

from contrail.ml.delay_model import ForestSettings
from contrail.plans.flights import keyed_input
from contrail.plans.ingest import flight_feed_ingest
from contrail.plans.intervals import calibrated_intervals, prediction_intervals

SMALL = ForestSettings(num_trees=5, max_depth=5)
CUTOFF = "2009-03-01 00:00:00"


def new_folder():
    return tempfile.mkdtemp(prefix="contrail-models-") + "/store"


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def test_intervals_use_the_exact_error_at_the_needed_rank(spark):
    errors = [("Lr", "A", float(e)) for e in range(19, 0, -1)] + [("Lr", "B", 100.0 + e) for e in range(8)] + [("Rf", "A", 5.0)]
    asked = [(m, o, i, 10.0) for i, (m, o) in enumerate([("Lr", "A"), ("Lr", "B"), ("Lr", "C"), ("Rf", "A"), ("Xx", "A")])]
    found = calibrated_intervals(
        spark.createDataFrame(asked, "Model string, Origin string, flight_id long, prediction double"),
        spark.createDataFrame(errors, "Model string, Origin string, error double"),
    )
    # A: rank 18 of 19. B has 8 errors, one too few: rank 26 of all 27 serves, as for C.
    assert {(r.Model, r.Origin): (r.n, r.lower, r.upper) for r in found.collect()} == {
        ("Lr", "A"): (19, -8.0, 28.0), ("Lr", "B"): (27, -96.0, 116.0), ("Lr", "C"): (27, -96.0, 116.0),
        ("Rf", "A"): (1, None, None), ("Xx", "A"): (0, None, None),
    }
