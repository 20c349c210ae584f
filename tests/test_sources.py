"""Sources and sinks: CSV extracts, JSON run metadata, prediction formats."""

from __future__ import annotations

import csv
import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from attrition import spec
from attrition.plans import deliveries
from attrition.sources import files
from attrition.sources.tables import EXTRACT_SCHEMA


def test_scan_csv_reads_tokens_as_missing_but_keeps_a_lone_space(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(f.name for f in EXTRACT_SCHEMA.fields)
    # Customer rows made up for the test.
    row1 = ["0001-AAAAAA", "Male", "0", "Yes", "No", "0", "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "Month-to-month", "Yes", "Mailed check", "20.5", " ", "No", "2025-01-01 02:00:00", "2025-01-01 03:00:00",
            "f.csv"]
    row2 = ["0002-BBBBBB", "NA", "1", "", "No", "5", "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "One year", "No", "Mailed check", "30.0", "150", "null", "2025-01-01 02:00:00", "2025-01-01 03:00:00",
            "f.csv"]
    with open(os.path.join(folder, "extract.csv"), "w") as fh:
        fh.write(header + "\n" + ",".join(row1) + "\n" + ",".join(row2) + "\n")
    rows = {r.customerID: r for r in files.scan_csv(spark, folder).collect()}
    assert rows["0001-AAAAAA"].TotalCharges == " "
    assert rows["0002-BBBBBB"].gender is None and rows["0002-BBBBBB"].Partner is None
    assert rows["0002-BBBBBB"].Churn is None and rows["0002-BBBBBB"].tenure == 5


def test_run_metadata_json_records_source_file(spark):
    folder = tempfile.mkdtemp(prefix="runs-")
    docs = [{"model_id": "m1", "model_name": "n", "model_type": "xgboost", "stage": "staging",
             "performance_metrics": {"f1_score": 0.8}},
            {"model_id": "m2", "model_name": "n", "model_type": "xgboost", "stage": "production",
             "metrics": {"f1_score": 0.7}}]
    for d in docs:
        with open(os.path.join(folder, f"{d['model_id']}.json"), "w") as fh:
            json.dump(d, fh, indent=2)
    rows = {r.model_id: r for r in files.scan_run_metadata(spark, folder).collect()}
    assert rows["m1"].performance_metrics == {"f1_score": 0.8} and rows["m2"].metrics == {"f1_score": 0.7}
    assert rows["m1"].source_file.endswith("m1.json")


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_predictions_round_trip(spark, fmt):
    df = spark.createDataFrame([("c1", 1, 0.3, 0.7), ("c2", 0, 0.9, 0.1)],
                               "customerID string, prediction int, probability_class_0 double, "
                               "probability_class_1 double")
    path = os.path.join(tempfile.mkdtemp(prefix="pred-"), "out")
    files.write_predictions(df, path, fmt)
    back = files.read_predictions(spark, path, df.schema, fmt)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_unknown_prediction_format_fails(spark):
    df = spark.createDataFrame([("c1", 1)], "customerID string, prediction int")
    with pytest.raises(ValueError):
        files.write_predictions(df, tempfile.mkdtemp(prefix="pred-"), "avro")


def test_scan_csv_keeps_odd_texts_and_reads_every_missing_marker(spark):
    """The fields are made up for the test."""
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("note", T.StringType()), T.StructField("n", T.DoubleType())])
    notes = ['two\nlines', 'a\r\nb', 'say "no", twice', " padded ", " ", "ünï 日本", "NAN", "na", "-"] + files.NA_TOKENS
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        writer = csv.writer(fh, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerow(["name", "note", "n"])
        writer.writerows([i, note, "NaN" if i % 2 else "0.1"] for i, note in enumerate(notes))
    got = {int(r.name): r for r in files.scan_csv(spark, folder, schema, file_column="file").collect()}
    assert [got[i].note for i in range(len(notes))] == [None if n in files.NA_TOKENS else n for n in notes]
    assert {r.file for r in got.values()} == {"a.csv"} and got[0].n == 0.1 and got[1].n is None
    open(os.path.join(folder, "b.csv"), "w").close()
    with pytest.raises(ValueError):
        files.scan_csv(spark, folder, schema)
    with pytest.raises(AnalysisException):
        files.scan_csv(spark, os.path.join(folder, "absent"), schema)


def test_files_are_admitted_by_their_own_header(spark):
    """The files are made up for the test, some deliberately broken."""
    folder, out = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp()
    names = spec.SOURCE_COLUMNS
    row = {n: {"SeniorCitizen": "0", "tenure": "7", "MonthlyCharges": "20.5"}.get(n, f"{n} text") for n in names}

    def deliver(name: str, header: list[str], rows: list[dict]) -> None:
        with open(os.path.join(folder, name), "w", newline="") as fh:
            csv.writer(fh).writerows([header, *[[r.get(h.strip(), "x") for h in header] for r in rows]])

    deliver("good.csv", names, [row, row | {"tenure": "NA", "gender": "two\nlines"}])
    deliver("moved.csv", [f" {n} " for n in reversed(names)], [row])
    deliver("more.csv", [*names, "region"], [row])
    deliver("less.csv", [n for n in names if n != "Contract"], [row, row])
    deliver("text.csv", names, [row | {"tenure": "unknown"}, row | {"SeniorCitizen": "0.5", "tenure": "99999999999"}])
    deliver("bare.csv", names, [])
    report = {r.source_file: tuple(r)[1:] for r in deliveries.admit_files(spark, folder, out).collect()}
    assert report == {"good.csv": (2, [], [], 0, True), "moved.csv": (1, [], [], 0, True), "more.csv": (1, [], ["region"], 0, True),
                      "less.csv": (2, ["Contract"], [], 0, False), "text.csv": (2, [], [], 3, False), "bare.csv": (0, [], [], 0, True)}
    loaded = spark.read.parquet(f"{out}/customers").collect()
    assert len(loaded) == 4 and {r.Contract for r in loaded} == {"Contract text"} and {r.tenure for r in loaded} == {7, None}
    held = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.source_file, r.reason) for r in held) == [("less.csv", "missing column Contract")] * 2 + [("text.csv", "3 bad integers")] * 2
    assert {r.record["tenure"] for r in held} == {"7", "unknown", "99999999999"}
