"""Finding places by misspelt names.

Two names within ``k`` typing errors of each other become equal once at most
``k`` letters are left out of each.  So names meet on such shortened forms, as
in an index of names with letters deleted, and only names that meet are
compared letter by letter.  No name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import strip_outer_space, tokens
from placelens.operators.ordering import first_by_order
from placelens.operators.resolve import resolve

#: Typing errors that are forgiven: letters to insert, delete or replace.
MOST_EDITS = 2

#: Names meet on so many first letters.  Near names have near beginnings, and
#: a long name would otherwise have a form for every pair of its letters.
_HEAD = 32


def shortened(name: Column) -> Column:
    """Hashes of what is left of the beginning of ``name`` without any two of its letters, any one, or none."""
    head = F.substring(name, 1, _HEAD)

    def without(i: Column, j: Column) -> Column:
        # Letters count from 1, so 0 leaves none out.
        return F.xxhash64(F.concat(F.substr(head, F.lit(1), i - 1), F.substr(head, i + 1, j - i - 1), F.substr(head, j + 1)))

    places = lambda start: F.sequence(start, F.length(head))
    return F.array_distinct(F.flatten(F.transform(
        places(F.lit(0)), lambda i: F.transform(places(i), lambda j: without(i, j)))))


def nearest_names(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Per ``query`` with any: the ``place_id`` whose name has the fewest ``edits``, then the most ratings.

    Places of one name are represented by the one that would win among them.
    """
    spelt = F.lower(strip_outer_space("name")).alias("spelt")
    names = first_by_order(places.where(F.col("name").isNotNull()).select(spelt, "place_id", "user_ratings_total"), ["spelt"],
                           [("user_ratings_total", False), ("place_id", True)], ["place_id", "user_ratings_total"])
    typed = queries.select("query", F.lower("query").alias("typed")).distinct()
    # Names have some hundred forms each, which Spark's size estimate leaves out: joined by merging, they
    # are never gathered in one process.
    met = (typed.select("query", "typed", F.explode(shortened(F.col("typed"))).alias("form"))
           .join(names.select("*", F.explode(shortened(F.col("spelt"))).alias("form")).hint("merge"), "form"))
    near = met.withColumn("edits", F.levenshtein("typed", "spelt", MOST_EDITS)).where("edits >= 0")
    return first_by_order(near, ["query"], [("edits", True), ("user_ratings_total", False), ("place_id", True)],
                          ["place_id", "edits"])


def resolve_misspelt(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Per request (``request_id``, ``query``): the place it names, and with how many ``edits``.

    The usual rule goes first; names that it resolves have none.  A query
    without any letter, digit or underscore finds nothing.
    """
    asked = requests.select("query").distinct()
    found = resolve(asked, places).withColumn("edits", F.lit(0))
    missed = asked.join(found, "query", "left_anti").where(F.size(tokens("query")) > 0)
    best = found.unionByName(nearest_names(missed, places))
    return (requests.select("request_id", "query").join(best, "query", "left")
            .join(places.select("place_id", "name"), "place_id", "left")
            .select("request_id", "query", "place_id", "name", "edits"))
