"""Plain-Python statements of the rules, used as brute-force references.

They run on small inputs in the test process only.
"""

from __future__ import annotations

import datetime as dt
import json
import re as stdre

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}_]+(?:'\p{L}+)*")
NEGATORS = {"not", "no", "never"}
FLAGS = ("serves_beer", "serves_breakfast", "serves_brunch", "serves_dinner",
         "serves_lunch", "serves_vegetarian_food", "serves_wine")
UTC = dt.timezone.utc


def tokens(text):
    return None if text is None else TOKEN.findall(text.lower())


def merged_lexicon(rows):
    """rows: (word, polarity, subjectivity, intensity)."""
    acc = {}
    for w, p, s, i in rows:
        a = acc.setdefault(w, [[], [], []])
        a[0].append(p)
        a[1].append(s)
        if i is not None and i == i:
            a[2].append(i)
    return {w: (sum(a[0]) / len(a[0]), sum(a[1]) / len(a[1]), (sum(a[2]) / len(a[2])) if a[2] else None)
            for w, a in acc.items()}


def _neg(t):
    return t is not None and (t in NEGATORS or t.endswith("n't"))


def score(text, lex):
    toks = tokens(text)
    if toks is None:
        return None
    ps, ss = [], []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if e is None or e[2] is not None:
            continue
        prev = toks[i - 1] if i >= 1 else None
        pe = lex.get(prev) if prev is not None else None
        intens = pe is not None and pe[2] is not None
        f = pe[2] if intens else 1.0
        neg = _neg(prev) or (intens and _neg(toks[i - 2] if i >= 2 else None))
        p = min(max(e[0] * f, -1.0), 1.0) * (-0.5 if neg else 1.0)
        s = min(max(e[1] * f, 0.0), 1.0)
        ps.append(p)
        ss.append(s)
    if not ps:
        return 0.0, 0.0, 0
    tp = ts = 0.0
    for p, s in zip(ps, ss):
        tp += p
        ts += s
    return tp / len(ps), ts / len(ps), len(ps)


# --- topic messages -------------------------------------------------------


def _digits_int(v, bits=32):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None
    if isinstance(v, str) and stdre.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n if n < 2 ** (bits - 1) else None
    return None


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int | float):
        return float(v)
    if isinstance(v, str) and stdre.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return float(v)
    return None


def _types(v):
    if isinstance(v, list):
        return [x if isinstance(x, str) or x is None else json.dumps(x) for x in v]
    if isinstance(v, str):
        s = v.strip()
        for cand in (s, s.replace("'", '"')):
            try:
                out = json.loads(cand)
            except ValueError:
                continue
            if isinstance(out, list):
                return [x if isinstance(x, str) or x is None else json.dumps(x) for x in out]
        return None
    return None


def _flag(v):
    if v in ("True", True, "true"):
        return True
    if v in ("False", False, "false"):
        return False
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def payload(value: bytes):
    if value is None:
        return None, "empty"
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, "invalid_utf8"
    s = s.removeprefix("﻿").replace("\n", "")
    try:
        obj = json.loads(s)
    except ValueError:
        return None, "invalid_json"
    if isinstance(obj, dict):
        return [obj], None
    if isinstance(obj, list) and all(isinstance(x, dict) for x in obj):
        return obj, None
    return None, "invalid_json"


def decode_record(r: dict, with_scores=False):
    loc = ((r.get("geometry") or {}) if isinstance(r.get("geometry"), dict) else {}).get("location")
    loc = loc if isinstance(loc, dict) else {}
    t = _digits_int(r.get("time"), 64)
    rating = r.get("rating")
    out = {
        "city": _text(r.get("city")), "place_id": _text(r.get("place_id")), "name": _text(r.get("name")),
        "types": _types(r.get("types")), "user_ratings_total": _digits_int(r.get("user_ratings_total")),
        "lat": _num(loc.get("lat")), "lon": _num(loc.get("lon")),
        **{f: _flag(r.get(f)) for f in FLAGS},
        "time": None if t is None else dt.datetime.fromtimestamp(t, UTC).replace(tzinfo=None),
        "author_name": _text(r.get("author_name")), "author_url": _text(r.get("author_url")),
        "text": _text(r.get("text")),
        "rating": (rating if isinstance(rating, int) and not isinstance(rating, bool)
                   and -2**31 <= rating < 2**31 else None),
    }
    if with_scores:
        out["polarity"] = _num(r.get("polarity"))
        out["subjectivity"] = _num(r.get("subjectivity"))
    return out


# --- place documents ------------------------------------------------------

_NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}


def decode_refs(s: str) -> str:
    def rep(m):
        t = m.group(0)
        if t in _NAMED:
            return _NAMED[t]
        if t.startswith("&#x") or t.startswith("&#X"):
            return chr(int(t[3:-1], 16))
        if t.startswith("&#"):
            return chr(int(t[2:-1]))
        return t
    return stdre.sub(r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&amp;|&lt;|&gt;|&quot;", rep, s)


def city_nearby(html):
    if html is None:
        return "Unknown"
    m = stdre.search(r'<span class="locality">(.*?)</span>', html)
    if not m:
        return "Unknown"
    return decode_refs(stdre.sub(r"<[^>]*>", "", m.group(1)))


def city_direct(components):
    if components is None or len(components) < 3:
        return "Unknown"
    return components[2]["short_name"]
