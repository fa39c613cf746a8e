"""License names and license notices in texts.

Names are found as phrases of consecutive words. Notices are found by an exact
set-similarity join between the lines of all texts and a small table of notice
templates: a line matches when it holds at least ``containment`` of a template's
different words. Template words are ordered by how rare they are in the whole
corpus. A line that matches must then hold one of a template's first few words
(prefix filter), have enough template words (length filter), and have enough of
them left after the first one that both share (positional filter); only lines
that pass all three are compared in full.

The templates are few and bounded, so each task joins its own lines with them
inside the rows of the texts, and no text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprof.llm.columns import let

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words once A to Z are lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license, with its label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: Sentences of standard license notices, with the license's label.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Released under the BSD License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def spaced_words(text: Column) -> Column:
    """The words of ``text`` in lower case, with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(text, UPPER, LOWER), F.lit(" ")), BETWEEN, " ")


def _spaces(spaced: Column) -> Column:
    return F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))


def _template_words(notice: str) -> list[str]:
    letters = [c.lower() if c.isascii() else c for c in notice]
    return sorted(set("".join(c if c.isalnum() or not c.isascii() else " " for c in letters).split()))


def word_order(docs: DataFrame, wanted: list[str], text_column: str = "text") -> list[str]:
    """``wanted`` words from the rarest to the most frequent in all texts of ``docs``."""
    found = F.filter(F.split(spaced_words(F.col(text_column)), " "), lambda w: w.isin(wanted))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()  # one row a wanted word at most
    known = {row["word"]: row["count"] for row in counts}
    return sorted(wanted, key=lambda w: (known.get(w, 0), w))


def _templates(order: list[str], notices, containment: float) -> list[tuple[str, list[int], int, list[int]]]:
    """Each template's label, words (their places in ``order``, sorted), words needed, and prefix."""
    place = {word: k for k, word in enumerate(order)}
    found = []
    for label, notice in notices:
        ranks = sorted(place[w] for w in _template_words(notice))
        need = math.ceil(containment * len(ranks) - 1e-9)
        found.append((label, ranks, need, ranks[: len(ranks) - need + 1]))
    return found


def _matches(lines: Column, order: list[str], templates, rarest: list[str]) -> Column:
    """``label, line, containment`` of each line and template that reach the threshold."""
    place_of = F.create_map(*[F.lit(x) for pair in zip(order, range(len(order)), strict=True) for x in pair])

    def one(own: Column, line: Column, label: str, ranks: list[int], need: int, prefix: list[int]) -> Column:
        """The match of one template, given a line's template words as sorted places."""

        def verified(shared: Column) -> Column:
            left = F.least(len(ranks) - F.array_position(F.lit(ranks), shared), F.size(own) - F.array_position(own, shared))
            both = F.size(F.array_intersect(own, F.lit(ranks)))
            found = F.struct(F.lit(label).alias("label"), line.alias("line"), (both / len(ranks)).alias("containment"))
            return F.when((left + 1 >= need) & (both >= need), found)

        first = F.get(F.filter(F.lit(prefix), lambda r: F.array_contains(own, r)), F.lit(0))
        return F.when(F.size(own) >= need, let(first, lambda r: F.when(r.isNotNull(), verified(r))))

    def compared(spaced: Column, line: Column) -> Column:
        known = F.array_distinct(F.filter(F.split(spaced, " "), lambda w: w.isin(order)))
        places = F.array_sort(F.transform(known, lambda w: F.element_at(place_of, w)))
        return let(places, lambda own: F.array_compact(F.array(*[one(own, line, *template) for template in templates])))

    spaced = F.transform(lines, lambda line, k: F.struct(spaced_words(line).alias("words"), k.alias("line")))
    likely = F.filter(spaced, lambda x: F.exists(F.split(x["words"], " "), lambda w: w.isin(rarest)))
    return F.flatten(F.transform(likely, lambda x: compared(x["words"], x["line"])))


def find_licenses(
    docs: DataFrame, *, text_column: str = "text", phrases=PHRASES, notices=NOTICES, containment: float = 0.9
) -> DataFrame:
    """``docs`` with a struct ``licenses`` of what its texts say about licenses.

    Its fields: ``n_words``; ``n_named``, the places where a phrase stands, with
    the word numbers ``first_word`` and ``last_word`` of the first and last one
    (from 0, null if there is none); ``named``, the phrases' labels; and
    ``notices``, each line that holds enough of a template as ``label, line,
    containment``. A null text counts as empty, repeated rows give equal
    results, an empty table stays empty, and an existing column ``licenses`` is
    replaced.
    """
    order = word_order(docs, sorted({w for _, notice in notices for w in _template_words(notice)}), text_column)
    templates = _templates(order, notices, containment)
    rarest = sorted({order[r] for *_, prefix in templates for r in prefix})
    text = F.coalesce(F.col(text_column), F.lit(""))
    names = "|".join(phrase for phrase, _ in phrases)

    def read(spaced: Column) -> Column:
        stands = [F.contains(spaced, F.lit(f" {phrase} ")) for phrase, _ in phrases]
        anywhere = stands[0]
        for found in stands[1:]:
            anywhere = anywhere | found
        n_words = _spaces(spaced) - 1
        parts = F.when(anywhere, F.split(spaced, f"(?<= )(?=(?:{names}) )")).otherwise(F.array(spaced))

        def places(pieces: Column) -> Column:
            several = F.size(pieces) > 1
            return F.struct(
                n_words.cast("long").alias("n_words"),
                (F.size(pieces) - 1).cast("long").alias("n_named"),
                F.when(several, _spaces(F.get(pieces, F.lit(0))) - 1).cast("long").alias("first_word"),
                F.when(several, n_words - _spaces(F.element_at(pieces, -1))).cast("long").alias("last_word"),
                F.array_sort(
                    F.array_distinct(
                        F.array_compact(F.array(*[F.when(s, label) for s, (_, label) in zip(stands, phrases, strict=True)]))
                    )
                ).alias("named"),
                F.when(
                    F.exists(F.split(spaced, " "), lambda w: w.isin(rarest)),
                    _matches(F.split(text, "\n"), order, templates, rarest),
                )
                .otherwise(F.array().cast("array<struct<label:string,line:int,containment:double>>"))
                .alias("notices"),
            )

        return let(parts, places)

    return docs.withColumn("licenses", let(spaced_words(text), read))
