"""Typed CSV ingest against a brute-force parse with Python's csv module, plus edge cases."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shelterstar.codes import RECORD_FIELDS
from shelterstar.sources.export_csv import parse_export_lines, read_export_files
from tests.conftest import canon

MISSING = {"NULL", "N/A", "NA", "None", ""}


def _us_time(s):
    if s is None or not re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)", s):
        return None
    try:
        return dt.datetime.strptime(s, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def _us_date(s):
    if s is None or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%m/%d/%Y").date()
    except ValueError:
        return None


def brute_force(lines):
    """Parse each collected line on its own with the csv module."""
    names, good, bad = {}, [], []
    for f, n, text in sorted(lines):
        text = text.removesuffix("\r")
        if n == 1:
            names[f] = text.removeprefix("\ufeff").lower().replace(" ", "_").split(",")
        elif text:
            fields = next(csv.reader([text], quotechar='"', doublequote=True))
            record = {k: None if v in MISSING else v for k, v in zip(names[f], fields)}
            vals = [record.get(k) for k in RECORD_FIELDS]
            if len(fields) != 12:
                bad.append((f, n, "wrong_field_count"))
            elif _us_time(vals[2]) is None:
                bad.append((f, n, "bad_datetime"))
            elif vals[4] is not None and _us_date(vals[4]) is None:
                bad.append((f, n, "bad_birth_date"))
            else:
                vals[2], vals[4] = _us_time(vals[2]), _us_date(vals[4])
                good.append((f, n, *vals))
    return good, bad


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{root}/export_lines.parquet")
    good, bad = parse_export_lines(lines)
    exp_good, exp_bad = brute_force([(r.file_name, r.line_no, r.line) for r in lines.collect()])
    assert canon(good.collect()) == canon(exp_good)
    assert canon(bad.collect()) == canon(exp_bad)


def test_quotes_tokens_bom_and_bad_records(spark):
    header = "Animal ID,Name,DateTime,MonthYear,Date of Birth,Outcome Type,Outcome Subtype,Animal Type,Sex upon Outcome,Age upon Outcome,Breed,Color"
    rows = [
        ("f1", 1, "﻿" + header),
        ("f1", 2, 'A000001,"Bo, Jr",01/05/2014 09:52:09 AM,Jan 2014,NULL,Adoption,,Dog,Intact Male,1 year,"Say ""hi"" Mix",Black\r'),
        ("f1", 3, "A000002,Al,02/30/2014 09:52:09 AM,Feb 2014,,Adoption,,Dog,Intact Male,1 year,Mix,Black"),
        ("f1", 4, "A000003,Al,01/05/2014 09:52:09 AM,Jan 2014,,Adoption,Dog,Intact Male,1 year,Mix,Black"),
        ("f1", 5, ""),
        ("f2", 1, "id,name"),
        ("f2", 2, "A000004,Al,01/05/2014 09:52:09 AM,Jan 2014,,Adoption,,Dog,Intact Male,1 year,Mix,Black"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    good, bad = parse_export_lines(lines)
    g = good.collect()
    assert len(g) == 1 and g[0].name == "Bo, Jr" and g[0].breed == 'Say "hi" Mix' and g[0].color == "Black"
    assert g[0].date_of_birth is None and g[0].outcome_subtype is None
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [
        (2, "bad_datetime"), (3, "bad_datetime"), (4, "wrong_field_count")
    ]


def test_columns_may_come_in_any_order(spark):
    order = list(range(12))
    order[10], order[11], order[0], order[2] = 11, 10, 2, 0  # breed and color, animal id and time swapped
    header = [f.replace("_", " ").title() for f in RECORD_FIELDS]
    record = ["A000001", "Bo", "01/05/2014 09:52:09 AM", "Jan 2014", "", "Adoption", "", "Dog", "Intact Male", "1 year", "Mix", "Black"]
    rows = [("usual", 1, ",".join(header)), ("usual", 2, ",".join(record))]
    rows += [("other", 1, ",".join(header[i] for i in order)), ("other", 2, ",".join(record[i] for i in order))]
    good, bad = parse_export_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    a, b = good.drop("file_name", "line_no").collect()
    assert a == b and a.breed == "Mix" and a.color == "Black" and bad.count() == 0


def test_reading_files_gives_the_stored_lines(spark, sf001, tmp_path):
    from collections import defaultdict

    stored = spark.read.parquet(f"{sf001}/export_lines.parquet").orderBy("line_id").collect()
    files = defaultdict(list)
    for r in stored:
        files[r.file_name].append(r.line)
    for name, text in files.items():
        out = tmp_path / "csv" / name
        out.parent.mkdir(parents=True, exist_ok=True)
        out.write_bytes(("\n".join(text) + "\n").encode("utf-8"))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # cuts files into several blocks
    try:
        lines = read_export_files(spark, str(tmp_path / "csv"), str(tmp_path / "staging")).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    # reading text drops a file's byte-order mark
    expected = [(name, n, line.removeprefix("\ufeff")) for name in sorted(files) for n, line in enumerate(files[name], 1)]
    assert [(r.file_name.split("/csv/")[1], r.line_no, r.line) for r in lines] == expected
    assert [r.line_id for r in lines] == list(range(1, len(expected) + 1))


def test_generated_quoting_round_trips(spark):
    import io
    import random

    rng = random.Random(11)
    pieces = ["Bo", "a,b", 'say "hi"', " lead", "trail ", '""', ",", '"', "Zoë", "x y"]
    header = "Animal ID,Name,DateTime,MonthYear,Date of Birth,Outcome Type,Outcome Subtype,Animal Type,Sex upon Outcome,Age upon Outcome,Breed,Color"
    lines, expected = [("f", 1, header)], []
    for n in range(2, 302):
        fields = [f"A{n:06d}", rng.choice(pieces), "01/05/2014 09:52:09 AM", "Jan 2014", "01/01/2010"]
        fields += [rng.choice(pieces) for _ in range(7)]
        buf = io.StringIO()
        csv.writer(buf, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator="").writerow(fields)
        lines.append(("f", n, buf.getvalue()))
        expected.append((n, fields[1], fields[5], fields[11]))
    good, bad = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    got = sorted((r.line_no, r.name, r.outcome_type, r.color) for r in good.collect())
    assert bad.count() == 0
    assert got == sorted(expected)


def test_long_quoted_fields_and_doubled_quotes_are_counted(spark):
    from shelterstar.sources.export_csv import field_count

    texts = ['"' + "a,b" * 40_000 + '",x', '"a "","" b",c', '"",""', "a,b,"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(field_count(F.col("t"))).collect()] == [2, 2, 2, 3]


def test_times_with_a_trailing_line_break_are_not_times(spark):
    from shelterstar.functions import sqltext

    df = spark.createDataFrame([("01/02/2020 03:04:05 AM\n", "01/02/2020\r")], "t string, d string")
    row = df.select(F.expr(sqltext.us_time("t")), F.expr(sqltext.us_date("d"))).first()
    assert tuple(row) == (None,) * 2
