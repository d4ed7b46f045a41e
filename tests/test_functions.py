"""Column functions against Python's datetime on generated text, odd values included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shelterstar.functions import sqltext


def _us_time_text(rng):
    m, d, y = rng.randint(0, 13), rng.randint(0, 32), rng.randint(1995, 2030)
    h, mi, s = rng.randint(0, 13), rng.randint(0, 60), rng.randint(0, 60)
    ampm = rng.choice(["AM", "PM", "am", "XM"])
    return f"{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d} {ampm}"


def _expected_us_time(text):
    try:
        if text[-2:] not in ("AM", "PM"):
            return None
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def _iso_text(rng):
    return f"{rng.randint(1995, 2030):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d} {rng.randint(0, 25):02d}:{rng.randint(0, 60):02d}"


def _expected_iso(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")
    except ValueError:
        return None


def _expected_date(text):
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y").date()
    except ValueError:
        return None


def test_parsers_agree_with_python(spark):
    rng = random.Random(7)
    us = [_us_time_text(rng) for _ in range(1000)]
    iso = [_iso_text(rng) for _ in range(500)]
    dates = [t[:10] for t in us[:500]]
    odd = ["", " 01/05/2014 09:52:09 AM", "01/05/2014 09:52:09 AM ", "1/5/2014 09:52:09 AM", None]
    df = spark.createDataFrame([(t,) for t in us + iso + dates + odd], "s string")
    rows = df.select(
        "s",
        F.expr(sqltext.us_time("s")).alias("us"),
        F.expr(sqltext.iso_minute_time("s")).alias("iso"),
        F.expr(sqltext.outcome_time("s")).alias("any"),
        F.expr(sqltext.us_date("s")).alias("d"),
    ).collect()
    for r in rows:
        s = r.s
        strict_us = s is not None and len(s) == 22 and _expected_us_time(s) is not None
        strict_iso = s is not None and len(s) == 16 and s[4] == "-" and _expected_iso(s) is not None
        strict_date = s is not None and len(s) == 10 and s[2] == "/" and _expected_date(s) is not None
        assert r.us == (_expected_us_time(s) if strict_us else None), s
        assert r.iso == (_expected_iso(s) if strict_iso else None), s
        assert r.any == (r.us or r.iso), s
        assert r.d == (_expected_date(s) if strict_date else None), s
