"""Finds licence notices in texts.

Texts and notice templates become runs of five words.  A text window shares a
MinHash band with a template when it holds the template's least run under the
band's hash function, so the windows that share any band are found by looking
those few runs up in every text.  Each is then compared with the template: it
matches if it holds at least ``MIN_CONTAINED`` of the template's runs.

A window that holds a share ``c`` of a template's runs is missed with
probability ``(1 - c) ** BANDS``: under 1 in 300,000 at 0.8, never at 1.

A template of fewer than five words is one run of its own length, and texts are
searched for it at that length.  NULL texts match nothing, nor do templates
without a word.  Rows with equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN, BANDS, MIN_CONTAINED = 5, 8, 0.8


def _under(*names: str) -> list[str]:
    """The usual ways to say that something is under a licence of these names."""
    return [f"{start} the {name}" for name in names for start in (
        "under", "under the terms of", "licensed under", "released under", "this work is licensed under")]


def _gnu(title: str, short: str, version: str) -> list[str]:
    """Wordings of a GNU licence, with the header that its source files carry."""
    return [
        *_under(*(f"{name} {v}{version}" for name in (f"GNU {title}", f"GNU {short}", short) for v in ("version ", "v", "")),
                f"GNU {short}v{version}", f"{short}v{version}"),
        *([f"licensed under the GNU {title} v{version}.0"] if "." not in version else []),
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {title} as published by the Free Software Foundation, either version {version} of the License, "
        "or (at your option) any later version",
        f"under the terms of version {version} of the GNU {title}"]


def _creative_commons(short: str, title: str) -> list[str]:
    return [f"{start}{name}" for start in ("under ", "licensed under ", "this work is licensed under ") for name in (
        f"CC {short} 4.0", f"a Creative Commons {title} 4.0 International License",
        f"the Creative Commons {title} 4.0 International License")]


_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
              "provided that the following conditions are met")
_BSD_2 = (f"{_BSD_START}: 1. Redistributions of source code must retain the above copyright notice, this list of "
          "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
          "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
          "provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission")

#: Notices by SPDX identifier, as projects and pages commonly state them.
NOTICES = {
    "Apache-2.0": _under("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                         "Apache Software License, Version 2.0", "Apache Software License 2.0"),
    "MIT": [*_under("MIT License", "MIT Licence"), "licensed under MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"],
    "ISC": [*_under("ISC License", "ISC Licence"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-2.0": [*_gnu("Library General Public License", "LGPL", "2"), *_gnu("Lesser General Public License", "LGPL", "2")],
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    "BSD-2-Clause": [*_under("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
                     f"{_BSD_2} This software is provided by"],
    # The opening words alone don't tell the BSD licences apart; the three-clause one is the most common.
    "BSD-3-Clause": [*_under("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
                     _BSD_START, f"{_BSD_2} 3. {_BSD_NAMES}"],
    "BSD-4-Clause": [f"{_BSD_2} 3. All advertising materials mentioning features or use of this software must display the "
                     "following acknowledgement: This product includes software developed by the organization. "
                     f"4. {_BSD_NAMES}"],
    "MPL-2.0": [*_under("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
for _name, _texts in NOTICES.items():
    _texts.append(f"SPDX-License-Identifier: {_name}")
#: No licence at all; named as SPDX names what its list lacks.
NOTICES["LicenseRef-All-Rights-Reserved"] = ["All rights reserved"]


class _Template(NamedTuple):
    license: str
    n_words: int
    runs: list[int]

    @property
    def size(self) -> int:
        """Words in each run."""
        return min(self.n_words, RUN)

    @property
    def slack(self) -> int:
        """How far words added to a notice may shift its runs."""
        return len(self.runs) // 2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    """A hash for each word; case and punctuation don't matter."""
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), lambda w: w != "")
    return F.transform(tokens, lambda w: F.xxhash64(w))


def _runs(words: Column, size: int) -> Column:
    """Hashes of every run of ``size`` words; NULL if there are fewer."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(size)))))


def _templates(spark: SparkSession, notices: Mapping[str, list[str]]) -> list[_Template]:
    """Each notice's licence and runs.  As many rows as there are notices."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    found = spark.createDataFrame(rows, "license string, text string").select("license", _words(F.col("text")).alias("w"))
    longest = F.coalesce(*(_runs(F.col("w"), size) for size in range(RUN, 0, -1)))
    return [_Template(*r) for r in found.select("license", F.size("w"), longest).collect() if r[1]]


def _probes(templates: list[_Template]) -> set[int]:
    """The least run of every template in every band."""
    found = set()
    for t in templates:
        for band in range(BANDS):
            salt = (band * 0x9E3779B97F4A7C15) % (1 << 63)
            found.add(min(t.runs, key=lambda h: ((h ^ salt) * 0xBF58476D1CE4E5B9) % (1 << 64)))
    return found


def _places(words: Column, templates: list[_Template]) -> Column:
    """Where a text holds a probe of the templates, which have runs of one size, and the runs around it."""
    known = F.array(*(F.lit(h) for h in sorted(_probes(templates))))
    reach = max(len(t.runs) + t.slack for t in templates)

    def places(runs: Column) -> Column:
        hits = lambda wanted: F.filter(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))),
                                       lambda x: F.array_contains(wanted, x["h"]))
        place = lambda x, begin: F.struct(x["h"].alias("probe"), x["i"].alias("at"), begin.alias("begin"),
                                          F.slice(runs, begin + 1, F.lit(2 * reach)).alias("near"))
        return _let(F.array_intersect(runs, known), lambda wanted: F.when(F.size(wanted) > 0, F.transform(
            hits(wanted), lambda x: place(x, F.greatest(x["i"] - reach, F.lit(0))))))

    return F.coalesce(_let(_runs(words, templates[0].size), places),
                      F.array().cast("array<struct<probe:bigint,at:int,begin:int,near:array<bigint>>>"))


def scan(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per document and licence found in it: ``license``, ``n_places``
    (distinct places), ``first_word`` (where the first begins, from 0) and
    ``contained`` (the best share of a notice's runs)."""
    spark = docs.sparkSession
    templates = _templates(spark, notices)
    by_size = [[t for t in templates if t.size == size] for size in sorted({t.size for t in templates})]
    # A place is compared with every notice that has its run, so that the best of sister licences is among them.
    probes = spark.createDataFrame(
        [(h, t.license, t.n_words, t.runs.index(h), t.slack, t.runs)
         for group in by_size for known in [_probes(group)] for t in group for h in sorted(known.intersection(t.runs))],
        "probe bigint, license string, n_words int, offset int, slack int, runs array<bigint>")

    found = docs.select(docs[key].alias("id"), F.explode(_let(
        _words(docs[text]), lambda words: F.concat(*(_places(words, group) for group in by_size)))).alias("w"))
    start = F.col("at") - F.col("offset")
    window = F.slice("near", F.greatest(start - F.col("slack") - F.col("begin"), F.lit(0)) + 1,
                     F.size("runs") + 2 * F.col("slack"))
    matched = (found.select("id", "w.*").join(F.broadcast(probes), "probe")
               .withColumn("held", F.size(F.array_intersect("runs", window)))
               .withColumn("contained", F.col("held") / F.size(F.array_distinct("runs")))
               .where(F.col("contained") >= MIN_CONTAINED)
               .withColumn("start", F.greatest(start, F.lit(0))))
    # Notices of sister licences differ in a word: each place counts for the best match.
    best = matched.groupBy("id", "at", "probe").agg(
        F.max(F.struct("held", "contained", "n_words", "license", "start")).alias("b")).select("id", "b.*")
    # Matches of one notice may begin some words apart; another place lies mostly behind those before it.
    end = lambda x: x["start"] + x["n_words"]
    places = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "n_words"))), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda so_far, x: F.struct(
            (so_far["n"] + F.when(2 * x["start"] + x["n_words"] >= 2 * so_far["end"], 1).otherwise(0)).alias("n"),
            F.greatest(so_far["end"], end(x)).alias("end")), lambda so_far: so_far["n"])
    return best.groupBy("id", "license").agg(
        places.alias("n_places"), F.min("start").alias("first_word"),
        F.max("contained").alias("contained")).withColumnRenamed("id", key)
