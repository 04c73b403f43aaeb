"""Serving rules and the search-index typing."""

from __future__ import annotations

import pytest

import datetime as dt
import re

from pyspark.sql import functions as F

from placelens.functions.time import parse_document_time
from placelens.operators import serving as SV
from placelens.plans import topics as TP
from placelens.sources.tables import read_table
from tests.compare import assert_same_rows


def test_document_time_formats(spark):
    # Made-up index values, including ones that must not parse.
    df = spark.createDataFrame([("2023-03-23 17:00:00",), ("1679590800000",), ("2023-03-23",), ("soon",),
                                (None,), ("2023-02-30",), ("1679590800",), ("2023-03-23 25:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_document_time("s")).collect()]
    assert got == [dt.datetime(2023, 3, 23, 17), dt.datetime(2023, 3, 23, 17), dt.datetime(2023, 3, 23), None,
                   None, None, dt.datetime(1970, 1, 20, 10, 33, 10, 800000), None]


def test_index_numbers(spark):
    df = spark.createDataFrame([(" 4.0 ",), ("-4.9",), ("+12",), ("4.",), ("x",), ("",), (None,), ("99999999999",)],
                               "s string")
    got = [r[0] for r in df.select(SV.index_int(F.col("s"))).collect()]
    assert got == [4, -4, 12, 4, None, None, None, None]
    df = spark.createDataFrame([("1.5",), ("-2e3",), (".5",), ("",), ("n/a",)], "s string")
    assert [r[0] for r in df.select(SV.index_float(F.col("s"))).collect()] == [1.5, -2000.0, 0.5, None, None]


def _int(s):
    if s is None:
        return None
    m = re.fullmatch(r"([+-]?)([0-9]+)(\.[0-9]*)?", s.strip())
    if not m:
        return None
    v = int(m.group(1) + m.group(2))
    return v if -2**31 <= v < 2**31 else None


def _float(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def _time(s):
    if s is None:
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d")
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]{1,15}", s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(s))
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_matches_python(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    expected = []
    for r in read_table(spark, sf_mid, "search_docs").collect():
        d = r["data"]
        loc = (d["geometry"] or {}) and d["geometry"]["location"]
        expected.append((r["doc_id"], d["city"], d["place_id"], d["name"], d["types"], _int(d["user_ratings_total"]),
                         _float(loc["lat"]) if loc else None, _float(loc["lon"]) if loc else None,
                         *[d[f] for f in ("serves_beer", "serves_breakfast", "serves_brunch", "serves_dinner",
                                          "serves_lunch", "serves_vegetarian_food", "serves_wine")],
                         _time(d["time"]), d["author_name"], d["author_url"], d["text"], _int(d["rating"]),
                         _float(d["polarity"]), _float(d["subjectivity"])))
    assert_same_rows([tuple(r) for r in TP.conform_search_docs(spark, sf_mid).collect()], expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_law_and_reason_order(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    decoded = TP.decode_enriched_messages(spark, sf_mid)
    split = TP.split_servable(spark, sf_mid)
    assert split.count() == decoded.count()
    docs = TP.to_search_docs(spark, sf_mid)
    assert docs.count() == split.where("reject_reason IS NULL").count()
    rows = decoded.collect()
    reasons = {(r["partition"], r["offset"], r["item"]): r["reject_reason"] for r in split.collect()}
    for r in rows:
        first = next((f for f in SV.REQUIRED_FIELDS if r[f] is None), None)
        assert reasons[(r["partition"], r["offset"], r["item"])] == first
