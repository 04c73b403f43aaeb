"""Encoding records as topic messages and decoding them gives the values back."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from placelens.operators import messages as M
from tests.compare import assert_same_rows

SCHEMA = (
    "city string, place_id string, name string, types array<string>, user_ratings_total int, "
    "lat double, lon double, serves_beer boolean, serves_breakfast boolean, serves_brunch boolean, "
    "serves_dinner boolean, serves_lunch boolean, serves_vegetarian_food boolean, serves_wine boolean, "
    "time timestamp, author_name string, author_url string, text string, rating int"
)

text = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=40))
number = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
flag = st.one_of(st.none(), st.booleans())
when = st.one_of(st.none(), st.integers(0, 4_000_000_000).map(
    lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)))

# Made-up records covering the shapes the wire format must carry.
record = st.tuples(
    text, text, text, st.one_of(st.none(), st.lists(st.text(max_size=12), max_size=4)),
    st.one_of(st.none(), st.integers(0, 2**31 - 1)), number, number,
    flag, flag, flag, flag, flag, flag, flag, when, text, text, text,
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=25))
def test_encode_then_decode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    enc = M.encode_records(df, wrap_array=True).selectExpr(
        "CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value", "'reviews' AS topic",
        "0 AS partition", "monotonically_increasing_id() AS offset", "CAST(NULL AS TIMESTAMP) AS timestamp")
    back = M.decode_messages(enc).select(*M.DECODED_COLUMNS[3:])
    assert_same_rows([tuple(r) for r in back.collect()], rows, places=15)
