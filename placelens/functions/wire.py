"""The review topics' JSON wire format.

Three producers write one record shape in two dialects.  ``direct`` prints
lists with single quotes and totals as strings, writing ``False`` for absent
values; ``nearby`` writes JSON arrays and numbers and ``Unknown`` flags.  One
wire schema reads both: string fields capture a JSON array or number as text,
and the typed values are recovered from that text.  Where a number or a flag
differs from its text, such as ``true`` from ``"true"``, the field keeps the JSON
value itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.functions.text import col_of
from placelens.functions.time import seconds_to_timestamp

FLAG_COLUMNS = (
    "serves_beer", "serves_breakfast", "serves_brunch", "serves_dinner",
    "serves_lunch", "serves_vegetarian_food", "serves_wine",
)

_S, _V = T.StringType(), T.VariantType()

WIRE_RECORD = T.StructType(
    [T.StructField(n, _S) for n in ("city", "place_id", "name", "types")]
    + [T.StructField("user_ratings_total", _V)]
    + [T.StructField("geometry", T.StructType([T.StructField("location", T.StructType([
        T.StructField("lat", _S), T.StructField("lon", _S)]))]))]
    + [T.StructField(n, _V) for n in (*FLAG_COLUMNS, "time")]
    + [T.StructField(n, _S) for n in ("author_name", "author_url", "text")]
    + [T.StructField("rating", _V), T.StructField("polarity", _S), T.StructField("subjectivity", _S),
       T.StructField("_lone", T.BooleanType())]
)

# A payload's records, and behind them the mark that its text is followed by.
WIRE_MESSAGE = T.ArrayType(T.ArrayType(WIRE_RECORD))

_DIGITS = r"^[0-9]{1,18}$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def payload_text(value: Column | str) -> Column:
    """Message bytes as text: a leading byte-order mark and every line feed removed."""
    s = col_of(value).cast("string")
    return F.replace(F.regexp_replace(s, "^\ufeff", ""), F.lit("\n"), F.lit(""))


def valid_utf8(value: Column | str) -> Column:
    """True when the message bytes are valid UTF-8."""
    return F.is_valid_utf8(col_of(value).cast("string"))


def parse_json_payload(payload: Column | str) -> Column:
    """The payload's records with an end mark behind them; ``one_value`` checks and takes them.

    The reader stops after the first JSON value and ignores what follows.  So
    the payload is read as the first item of a list whose second is the mark:
    text that holds more than one value either breaks the list or moves the mark.
    """
    p = col_of(payload)
    lone = p.rlike(r"^\s*\{")
    listed = F.when(lone, F.concat(F.lit("[["), p, F.lit('],[{"_lone":true}]]'))).otherwise(
        F.concat(F.lit("["), p, F.lit(',[{"_lone":false}]]')))
    return F.from_json(listed, WIRE_MESSAGE, {"allowSingleQuotes": "false"})


def one_value(parsed: Column) -> Column:
    """The records of a payload that is one object or one array of objects, else NULL."""
    records, mark = F.get(parsed, F.lit(0)), F.get(F.get(parsed, F.lit(1)), F.lit(0))["_lone"]
    whole = (F.size(parsed) == 2) & (~mark | (F.size(records) == 1))
    return F.when(whole & ~F.exists(records, lambda r: r.isNull()), records)


def wire_integer(v: Column, digits: bool = True) -> Column:
    """A JSON integer, or with ``digits`` a string of digits, as a long; NULL for anything else."""
    kind, text = F.schema_of_variant(v), v.try_cast("string")
    integer = kind == "BIGINT"
    return F.when(integer | ((kind == "STRING") & text.rlike(_DIGITS)) if digits else integer, text.try_cast("long"))


def decimal_to_double(s: Column) -> Column:
    """A decimal number (exponent allowed) as a double; NULL for anything else."""
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def wire_types(s: Column) -> Column:
    """A JSON array, or a string holding one or a single-quoted list, as its items."""
    return F.from_json(s, T.ArrayType(_S))


def wire_flag(v: Column) -> Column:
    """The text ``True`` or the value ``true`` as true, likewise for false, anything else NULL."""
    json = F.to_json(v)
    return (F.when(json.isin('"True"', "true"), F.lit(True))
            .when(json.isin('"False"', "false"), F.lit(False)))


def typed_record(r: Column) -> list[Column]:
    """Typed columns of a wire record struct ``r``."""
    loc = r["geometry"]["location"]
    cols = [
        r["city"].alias("city"), r["place_id"].alias("place_id"), r["name"].alias("name"),
        wire_types(r["types"]).alias("types"),
        wire_integer(r["user_ratings_total"]).try_cast("int").alias("user_ratings_total"),
        decimal_to_double(loc["lat"]).alias("lat"), decimal_to_double(loc["lon"]).alias("lon"),
    ]
    cols += [wire_flag(r[f]).alias(f) for f in FLAG_COLUMNS]
    cols += [
        seconds_to_timestamp(wire_integer(r["time"])).alias("time"),
        r["author_name"].alias("author_name"), r["author_url"].alias("author_url"),
        r["text"].alias("text"), wire_integer(r["rating"], digits=False).try_cast("int").alias("rating"),
    ]
    return cols


def flag_word(flag: Column | str, unknown: str = "Unknown") -> Column:
    """A boolean flag as the producers print it."""
    c = col_of(flag)
    return F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit(unknown))
