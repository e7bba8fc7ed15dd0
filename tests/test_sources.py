"""Delivered CSV input: typed line parsing, header checks and input errors."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from contrail.session import empty_files
from contrail.sources import InputPathError, SchemaMismatchError
from contrail.sources import feed_lines as fl
from contrail.sources.csv_files import check_flight_csv, read_delivered_csv
from contrail.sources.layout import LAYOUT_NAMES

HEADER = ",".join(LAYOUT_NAMES)
GOOD = "2008,3,5,3,930,925,1100,1055,AA,12,N1,90,90,70,5,5,AAA,BBB,500,4,10,0,,0,NA,NA,NA,NA,NA"


def lines_frame(spark, files):
    rows = []
    for name, lines in files.items():
        for i, text in enumerate(lines, start=1):
            rows.append((name, i, text))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn(
        "delivered_at", F.current_timestamp()
    )


def test_parse_rules(spark):
    fields = GOOD.split(",")
    int_bad = list(fields)
    int_bad[9] = "1.5"
    int_bad[3] = "NA"
    lines = lines_frame(spark, {"f": [HEADER, GOOD, ",".join(int_bad), "", ",".join(fields[:20]), GOOD + ",extra,more", GOOD.replace(",10,0,", ",NaN,0,")]})
    rows = fl.parse_lines(lines).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 5, 6, 7]
    assert rows[1].FlightNum is None and rows[1].DayofWeek is None and rows[1].UniqueCarrier == "AA"
    assert rows[0].CancellationCode is None and rows[0].CarrierDelay == "NA"
    assert rows[2].TaxiOut is None and rows[2].Distance == 500 and rows[2].LateAircraftDelay is None
    assert rows[3].LateAircraftDelay == "NA"
    assert rows[4].TaxiOut != rows[4].TaxiOut


def test_header_status(spark):
    swapped = LAYOUT_NAMES[:]
    swapped[4], swapped[5] = swapped[5], swapped[4]
    files = {
        "ok": [HEADER, GOOD],
        "case": [HEADER.upper(), GOOD],
        "swapped": [",".join(swapped), GOOD],
        "missing": [",".join(LAYOUT_NAMES[:-1]), GOOD],
        "empty": [HEADER],
        "blank_only": [HEADER, ""],
    }
    got = {r.file_name: (r.status, r.data_lines) for r in fl.validate_files(lines_frame(spark, files)).collect()}
    assert got == {
        "ok": ("ok", 1), "case": ("ok", 1), "swapped": ("schema_mismatch", 1),
        "missing": ("schema_mismatch", 1), "empty": ("empty", 0), "blank_only": ("empty", 0),
    }
    accepted = {r.file_name for r in fl.accepted_rows(lines_frame(spark, files)).collect()}
    assert accepted == {"ok", "case"}


def test_quality_counts(spark):
    bad_num = GOOD.replace(",500,", ",5x0,")
    files = {"f": [HEADER, GOOD, "", GOOD + ",x", ",".join(GOOD.split(",")[:5]), bad_num]}
    r = fl.quality_report(lines_frame(spark, files)).collect()[0]
    assert (r.data_lines, r.empty_lines, r.short_lines, r.long_lines, r.bad_numbers) == (5, 1, 1, 1, 1)


def write_csv(folder, name, lines):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_files_errors_and_acceptance(spark):
    folder = tempfile.mkdtemp(prefix="contrail-csv-")
    with pytest.raises(InputPathError):
        check_flight_csv(spark, os.path.join(folder, "missing"))
    good = os.path.join(folder, "good")
    os.makedirs(good)
    write_csv(good, "a.csv", [HEADER.lower(), GOOD, GOOD])
    write_csv(good, "b.csv", [HEADER])
    assert check_flight_csv(spark, good).count() == 2
    mixed = os.path.join(folder, "mixed")
    os.makedirs(mixed)
    write_csv(mixed, "a.csv", [HEADER, GOOD])
    write_csv(mixed, "bad.csv", [",".join(reversed(LAYOUT_NAMES)), GOOD])
    with pytest.raises(SchemaMismatchError):
        check_flight_csv(spark, mixed)
    rows, headers = read_delivered_csv(spark, mixed)
    assert rows.count() == 1
    assert sorted(r.status for r in headers.collect()) == ["ok", "schema_mismatch"]


def test_any_file_name_is_read_and_empty_files_are_reported(spark):
    folder = tempfile.mkdtemp(prefix="contrail-csv-")
    for name in ("feb 2009.csv", "100%.csv", "a+b.csv", "x[1].csv"):
        write_csv(folder, name, [HEADER, GOOD])
    write_csv(folder, "bad file.csv", [",".join(reversed(LAYOUT_NAMES)), GOOD])
    open(os.path.join(folder, "nothing.csv"), "w").close()
    rows, headers = read_delivered_csv(spark, folder)
    assert rows.count() == 4
    rejected = {os.path.basename(r.file_path) for r in headers.collect() if r.status != "ok"}
    assert rejected == {"bad%20file.csv", "nothing.csv"}


def test_empty_files_are_found_quickly_among_many(spark):
    folder = tempfile.mkdtemp(prefix="contrail-csv-")
    for month in range(20):
        os.makedirs(os.path.join(folder, "2009", str(month)))
        for day in range(100):
            write_csv(os.path.join(folder, "2009", str(month)), f"{day}.csv", [HEADER])
    for name in ("nothing here.csv", "_SUCCESS", "2009/7/nothing.csv"):
        open(os.path.join(folder, name), "w").close()
    start = time.monotonic()
    found = empty_files(spark, folder)
    assert time.monotonic() - start < 10
    assert sorted(name.split(folder)[1] for name in found) == ["/2009/7/nothing.csv", "/nothing%20here.csv"]


def test_csv_reader_equals_line_parser(spark):
    folder = tempfile.mkdtemp(prefix="contrail-csv-")
    lines = [HEADER, GOOD, GOOD.replace(",12,", ",1.5,"), "", ",".join(GOOD.split(",")[:10]), GOOD + ",x"]
    write_csv(folder, "f.csv", lines)
    from_files = sorted(repr(tuple(r)) for r in read_delivered_csv(spark, folder)[0].collect())
    parsed = fl.parse_lines(lines_frame(spark, {"f": lines})).drop("file_name", "line_no")
    assert from_files == sorted(repr(tuple(r)) for r in parsed.collect())


def test_read_one_file_checks_it_first(spark):
    swapped = LAYOUT_NAMES[:]
    swapped[0], swapped[1] = swapped[1], swapped[0]
    lines = lines_frame(spark, {"good": [HEADER.title(), GOOD, ""], "bad": [",".join(swapped), GOOD]})
    assert fl.read_file(lines, "good").count() == 1
    with pytest.raises(SchemaMismatchError):
        fl.read_file(lines, "bad")
    with pytest.raises(InputPathError):
        fl.read_file(lines, "absent")


def test_csv_job_missing_path(spark):
    from contrail.plans.csv_job import run_arrival_delay_job

    with pytest.raises(InputPathError):
        run_arrival_delay_job(spark, os.path.join(tempfile.mkdtemp(prefix="contrail-csv-"), "missing"))
