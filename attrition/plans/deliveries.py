"""Admission of delivered extract files: each file is checked by its own header and values."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import spec
from attrition.sources import files
from attrition.sources.tables import EXTRACT_SCHEMA

CUSTOMERS = T.StructType([f for f in EXTRACT_SCHEMA.fields if f.name in spec.SOURCE_COLUMNS])
REPORT = ("source_file string, n_rows long, missing_columns array<string>, extra_columns array<string>, bad_integers long, "
          "accepted boolean")


def by_header(spark: SparkSession, headers: dict[str, list[str]]) -> list[tuple[list[str], DataFrame]]:
    """The text fields of all files, one table for each distinct header, with columns named ``f0``, ``f1``, ... by position."""
    groups: dict[tuple, list[str]] = {}
    for path, names in sorted(headers.items()):
        groups.setdefault(tuple(names), []).append(path)
    return [(list(names), files.read_fields(spark, paths, [f"f{i}" for i in range(len(names))])) for names, paths in groups.items()]


def field(names: list[str], column: str) -> Column:
    """The field below a column name, which may be padded; NULL if there is none."""
    trimmed = [name.strip() for name in names]
    return F.col(f"f{trimmed.index(column)}") if column in trimmed else F.lit(None).cast("string")


def bad_integer(value: Column) -> Column:
    known = files.present(value)
    whole = known.rlike(r"^\s*[+-]?[0-9]+\s*$") & known.try_cast("int").isNotNull()
    return (known.isNotNull() & ~whole).cast("long")


def admit_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Check the CSV files in ``path``, load the good ones and quarantine the others; one row for each file.

    A file is good if no expected column is missing and its integer columns hold whole numbers or
    nothing; further columns only get reported. ``out/customers`` gets the rows of good files with
    their types, ``out/quarantine`` those of others as delivered, by column name, with the reason.
    """
    headers = files.read_headers(spark, path)
    counts = {}
    for names, rows in by_header(spark, headers):
        bad = sum((bad_integer(field(names, c)) for c in spec.INTEGER_COLUMNS), F.lit(0))
        counts |= {r[files.FILE]: (r.n, r.bad) for r in rows.groupBy(files.FILE).agg(F.count("*").alias("n"), F.sum(bad).alias("bad")).collect()}
    report, good, reasons = [], {}, {}
    for at, names in headers.items():
        name, trimmed = os.path.basename(at), {n.strip() for n in names}
        rows, bad = counts.get(name, (0, 0))
        missing, extra = sorted(set(spec.SOURCE_COLUMNS) - trimmed), sorted(trimmed - set(spec.SOURCE_COLUMNS))
        report.append((name, rows, missing, extra, bad, not missing and not bad))
        if report[-1][-1]:
            good[at] = names
        else:
            reasons[at] = "; ".join([f"missing column {c}" for c in missing] + [f"{bad} bad integers"] * (bad > 0))
    empty = spark.createDataFrame([], T.StructType([*CUSTOMERS.fields, T.StructField("source_file", T.StringType())]))
    for names, rows in by_header(spark, good):
        fields = rows.select(*[field(names, c).alias(c) for c in CUSTOMERS.names], F.col(files.FILE).alias("source_file"))
        empty = empty.unionByName(files.typed(fields, CUSTOMERS))
    files.write_table(empty, os.path.join(out, "customers"))
    held = spark.createDataFrame([], "source_file string, reason string, record map<string,string>")
    why = F.create_map(*[F.lit(x) for at, text in reasons.items() for x in (os.path.basename(at), text)]) if reasons else None
    for names, rows in by_header(spark, {at: headers[at] for at in reasons}):
        # Repeated names keep their position, so that no field is lost.
        keys = [n if names.index(n) == i else f"{n}#{i}" for i, n in enumerate(names)]
        held = held.unionByName(rows.select(F.col(files.FILE).alias("source_file"), why[F.col(files.FILE)].alias("reason"),
                                            F.map_from_arrays(F.array(*map(F.lit, keys)), F.array(*[f"f{i}" for i in range(len(keys))])).alias("record")))
    files.write_table(held, os.path.join(out, "quarantine"))
    return spark.createDataFrame(report, REPORT)
