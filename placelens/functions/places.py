"""Expressions over place documents: city, address, category, coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelens.functions.text import col_of

# The five named character references decoded in address HTML, with their text.
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}

# A span whose class is exactly "locality", whatever its other attributes, with spans inside it.
_TEXT = r"(?:[^<]|<(?!/?span\b)[^>]*>)"
_LOCALITY = (r"""<span\b(?=[^>]*\sclass\s*=\s*(?:"locality"|'locality'|locality[\s>]))[^>]*>"""
             rf"((?:{_TEXT}|<span\b[^>]*>{_TEXT}*+</span>)*+)</span>")
_TAG = r"<[^>]*>"
_HTML_PIECES = r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[a-zA-Z0-9#]*;?|[^&]+"


def city_from_components(components: Column | str) -> Column:
    """``short_name`` of the third address component, ``Unknown`` with fewer than three."""
    c = col_of(components)
    return F.when(F.size(c) >= 3, F.get(c, 2)["short_name"]).otherwise(F.lit("Unknown"))


def decode_char_refs(text: Column | str) -> Column:
    """Decodes the named references above and numeric ones (``&#233;``, ``&#xE9;``).

    The text is cut into references and runs of other characters; each piece is
    decoded on its own, so ``&amp;lt;`` becomes ``&lt;`` and not ``<``.
    """
    pieces = F.regexp_extract_all(col_of(text), F.lit(_HTML_PIECES), 0)

    def decode(p: Column) -> Column:
        named = F.lit(None).cast("string")
        for ref, ch in NAMED_ENTITIES.items():
            named = F.when(p == F.lit(ref), F.lit(ch)).otherwise(named)
        dec = F.when(p.rlike(r"^&#[0-9]+;$"),
                     F.regexp_extract(p, r"^&#([0-9]+);$", 1).cast("long"))
        hexa = F.when(p.rlike(r"^&#[xX][0-9a-fA-F]+;$"),
                      F.conv(F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+);$", 1), 16, 10).cast("long"))
        code = F.coalesce(dec, hexa)
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        numeric = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        return F.coalesce(named, numeric, p)

    return F.array_join(F.transform(pieces, decode), "")


def city_from_address_html(html: Column | str) -> Column:
    """Text of the first ``span`` of class ``locality`` with inner tags removed and
    character references decoded; ``Unknown`` when absent."""
    h = col_of(html)
    found = h.rlike(_LOCALITY)
    inner = F.regexp_replace(F.regexp_extract(h, _LOCALITY, 1), _TAG, "")
    return F.when(found, decode_char_refs(inner)).otherwise(F.lit("Unknown"))


def format_address(components: Column | str) -> Column:
    """All component ``short_name`` values in order, joined by single spaces."""
    c = col_of(components)
    return F.coalesce(F.array_join(F.transform(c, lambda x: x["short_name"]), " "), F.lit(""))


def primary_type(types: Column | str) -> Column:
    """First category; NULL for a NULL or empty list."""
    return F.get(col_of(types), 0)


def has_type(types: Column | str, category: str) -> Column:
    """True when the list holds ``category`` exactly; NULL lists never match."""
    return F.coalesce(F.array_contains(col_of(types), F.lit(category)), F.lit(False))
