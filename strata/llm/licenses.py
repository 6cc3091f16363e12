"""Licences of files, from their own text or from the nearest directory above.

Each sentence and each paragraph that may be a licence notice becomes a sparse TF-IDF vector and
is compared with usual notices and file headers by cosine, and so is each whole text with the
full licences in ``license_texts``.  A licence file (named ``LICENSE``, ``COPYING`` and the
like) also covers its directory and all below it, until a directory has its own.

A notice that names a licence but none of its known versions gives the family alone, such as ``GPL``.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import written_copy

LEAST_LIKENESS = 0.6

#: Usual notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This source code is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0 Creative Commons Attribution",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0 Creative Commons Attribution ShareAlike",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Standard headers of source files, and titles of licences whose name and version stand apart.
HEADERS = [
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]
_VERSION = r"-(\d+)\.(\d+)$"
_HINT = r"(?i)licen[cs]e|public domain|redistribution|permission is hereby granted"
_FILE_NAME = r"(?i)(^|/)(un)?(licen[cs]es?|copying|notice)([.\-_][^/]*)?$"
_TERM = r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"


def full_texts() -> list[tuple[str, str]]:
    """Whole licences by SPDX identifier."""
    return [(x.stem, x.read_text("utf-8")) for x in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def _vectors(templates: list[tuple[str, str]]) -> tuple[list[tuple[str, dict[str, float]]], dict[str, float], float]:
    """Unit vectors of the templates, the rarity of their terms, and that of all other terms."""
    terms = [(name, set(re.findall(r"[^\W_]+(?:[.\-][^\W_]+)*", text.lower()))) for name, text in templates]
    every = set().union(*(own for _, own in terms))
    rarity = {t: math.log((1 + len(terms)) / (1 + sum(t in x for _, x in terms))) + 1 for t in every}
    vectors = []
    for name, own in terms:
        norm = math.sqrt(sum(rarity[t] ** 2 for t in own))
        vectors.append((name, {t: rarity[t] / norm for t in sorted(own)}))
    return vectors, rarity, math.log(1 + len(terms)) + 1


def _map(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in sorted(values.items()) for x in pair])


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _family(name: str) -> str:
    return re.sub(_VERSION, "", name)


def _named(name: str, terms: Column) -> Column:
    """The licence ``name``, or its family if ``terms`` don't hold its version."""
    version = re.search(_VERSION, name)
    if not version:
        return F.lit(name)
    major, minor = version.groups()
    written = [f"{major}.{minor}", *([major] if minor == "0" else [])]
    spellings = F.array(*[F.lit(v + w) for v in ("", "v") for w in written])
    return F.when(F.arrays_overlap(terms, spellings), name).otherwise(_family(name))


def _full_license(text: Column, templates: list[tuple[str, str]]) -> Column:
    """``(score, license)`` of the full licence that is most like a whole text.

    Terms of equal rarity are counted together, so that long texts meet as sets."""
    vectors, rarity, unknown = _vectors(templates)
    alike: dict[float, list[str]] = {}
    for term, weight in sorted(rarity.items()):
        alike.setdefault(weight, []).append(term)

    def squares(terms: Column, known: set[str]) -> Column:
        groups = [(w, [t for t in some if t in known]) for w, some in alike.items()]
        parts = [F.size(F.array_intersect(terms, F.lit(some))) * F.lit(w**2) for w, some in groups if some]
        return sum(parts[1:], parts[0])

    def best(terms: Column) -> Column:
        every = [t for some in alike.values() for t in some]
        others = F.size(F.array_except(terms, F.lit(every))) * F.lit(unknown**2)
        norm = F.sqrt(squares(terms, set(every)) + others)
        return F.array_max(
            F.array(
                *[
                    F.struct(
                        (squares(terms, set(own)) / F.lit(math.sqrt(sum(rarity[t] ** 2 for t in own))) / norm).alias("score"),
                        F.lit(name).alias("license"),
                    )
                    for name, own in vectors
                ]
            )
        )

    def near(terms: Column) -> Column:
        """Whether the share of known terms, a bound of the squared cosine, leaves a chance."""
        others = F.size(F.array_except(terms, F.lit(sorted(rarity))))
        return (F.size(terms) > 0) & (F.size(terms) - others >= LEAST_LIKENESS**2 * F.size(terms))

    return F.array_max(F.transform(F.filter(F.array(_terms(text)), near), best))


def own_license(text: Column, templates: dict[str, str]) -> Column:
    """``(exact, score, license)`` of the best notice in a whole text; null if there is none.

    A family, which isn't exact, counts only where no notice and no full licence tells the version."""
    short = _short_license(text, r"\n|(?<=[.!?])\s+(?=\p{Lu}\p{Ll})", list(templates.items()))
    headers, full = (
        [x for x in some if x[0] in templates or x[0].split("-")[0] in templates] for some in (HEADERS, full_texts())
    )
    found = [short]
    if headers:
        found.append(_short_license(text, r"\n[^\p{L}\p{N}\n]*\n", headers))
    if full:
        found.append(_full_license(text, full))
    families = {_family(name) for name in templates if re.search(_VERSION, name)} | {"BSD"}
    ranked = F.transform(
        F.filter(F.array(*found), lambda x: x["score"] >= LEAST_LIKENESS),
        lambda x: F.struct((~x["license"].isin(sorted(families))).alias("exact"), x["score"].alias("score"), x["license"].alias("license")),
    )
    # Nothing but the hint is looked for in most texts: the rest stands in the branch alone.
    return F.when(text.rlike(_HINT), F.array_max(ranked))


def _short_license(text: Column, ends: str, templates: list[tuple[str, str]]) -> Column:
    """``(score, license)`` of the best notice among the parts of a text."""
    vectors, rarity, unknown = _vectors(templates)
    weights = _map(rarity)

    def best(terms: Column) -> Column:
        squares = F.transform(terms, lambda t: F.pow(F.coalesce(weights[t], F.lit(unknown)), F.lit(2)))
        norm = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x))

        def compared(name: str, vector: Column) -> Column:
            parts = F.transform(terms, lambda t: F.coalesce(vector[t] * weights[t], F.lit(0.0)))
            dot = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
            return F.struct((dot / norm).alias("score"), _named(name, terms).alias("license"))

        return F.array_max(F.array(*[compared(name, _map(vector)) for name, vector in vectors]))

    parts = F.filter(F.split(text, ends), lambda s: s.rlike(_HINT))
    return F.array_max(F.transform(F.filter(F.transform(parts, _terms), lambda t: F.size(t) > 0), best))


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(
    files: DataFrame,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
    templates: dict[str, str] = TEMPLATES,
) -> DataFrame:
    """``(<id_col>, path, license, score, origin)`` for every file.

    ``origin`` is ``own`` for a notice in the file itself, or the directory whose licence file
    covers it; the root's is empty.  Without either, all three are null.  If a directory has several
    licence files, the best match counts, then the last name in the alphabet.

    A null text has no notice; a file with a null path inherits nothing.  Ids and paths may
    repeat.  An empty table gives an empty one.
    """
    own = own_license(F.col(text_col).cast("string"), templates)
    # Written once, without the texts: three steps read it.
    scanned = written_copy(files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), own.alias("own")))
    licensed = (
        scanned.where(F.col("own").isNotNull() & F.col("path").rlike(_FILE_NAME))
        .groupBy(_parent(F.col("path")).alias("origin"))
        .agg(F.max("own").alias("inherited"))
    )
    steps = F.split("directory", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/")
    )
    covered = (
        scanned.select(_parent(F.col("path")).alias("directory"))
        .where("directory IS NOT NULL")
        .distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("origin"))
        .join(licensed, "origin")
        .groupBy("directory")
        .agg(F.max_by(F.struct("origin", "inherited"), F.length("origin")).alias("nearest"))
    )
    found = F.coalesce("own", "nearest.inherited")
    return (
        scanned.withColumn("directory", _parent(F.col("path")))
        .join(covered, "directory", "left")
        .select(
            F.col("id").alias(id_col),
            "path",
            found["license"].alias("license"),
            found["score"].alias("score"),
            F.when(F.col("own").isNotNull(), "own").otherwise(F.col("nearest.origin")).alias("origin"),
        )
    )
