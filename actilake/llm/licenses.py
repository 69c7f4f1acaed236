"""Licence scan: passages of documents that read like a known licence text, in Spark expressions."""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening notices and short texts of common licences, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _bigrams(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def signature(templates: list[list[str]], least: float) -> list[str]:
    """Words of which every passage near enough to a template has at least one.

    A near passage lacks at most a certain number of the template's bigrams, so words that stand in one more
    bigram than that are enough. Long words that serve several templates are taken first.
    """
    chosen: set[str] = set()
    for bigrams in sorted(templates, key=len):
        left, lacking = {tuple(b.split()) for b in bigrams}, int(len(bigrams) * (1 - least / (2 - least)) + 1e-9)
        while len(bigrams) - len(left) <= lacking:
            count = {w: sum(w in b for b in left) for b in left for w in b}
            word = max(sorted(count), key=lambda w: (w in chosen, len(w) > 4, count[w], len(w)))
            chosen.add(word)
            left = {b for b in left if word not in b}
    return sorted(w for w in chosen if not any(v != w and v in w for v in chosen))


def _once(value: Column, then) -> Column:
    """then(value), with value computed once and not again wherever it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _split(text: Column) -> Column:
    return F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """The different pairs of neighbouring words."""
    first, second = F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1)
    return F.array_distinct(F.zip_with(first, second, lambda a, b: F.concat(a, F.lit(" "), b)))


def _dice(pairs: Column, bigrams: Column) -> Column:
    return 2.0 * F.size(F.array_intersect(pairs, bigrams)) / (F.size(pairs) + F.size(bigrams))


def _inside(text: Column, templates: list[tuple[str, str]], telling: list[str], least: float) -> Column:
    """Score and name of every template that stands somewhere in a text, whatever is around it or marks its lines.

    Wherever a telling word stands, each template that has this word is laid over the text with the two in one place, and is
    compared with the words below it. At the ends of a text these can be fewer, so their number is checked first.
    """
    places: dict[str, list[dict]] = {}
    for name, template in templates:
        for before, word in enumerate(_words(template)):
            if any(t in word for t in telling):
                places.setdefault(word, []).append({"license": name, "bigrams": _bigrams(template), "size": len(_words(template)), "before": before})
    by_word = F.from_json(F.lit(json.dumps(places)), "map<string, array<struct<license: string, bigrams: array<string>, size: int, before: int>>>")

    def look(words: Column) -> Column:
        def lay(spot: Column, place: Column) -> Column:
            first = spot["at"] + 1 - place["before"]
            start = F.greatest(first, F.lit(1))
            size = F.least(first + place["size"] - 1, F.size(words)) - start + 1
            score = _once(_pairs(F.slice(words, start, size)), lambda pairs: _dice(pairs, place["bigrams"]))
            return F.when(size > F.size(place["bigrams"]) * least / (2 - least), F.struct(score.alias("dice"), place["license"].alias("license")))

        spots = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*places), F.struct(w.alias("word"), i.alias("at")))), lambda s: s.isNotNull())
        laid = F.transform(spots, lambda spot: F.transform(F.try_element_at(by_word, spot["word"]), lambda place: lay(spot, place)))
        return F.filter(F.flatten(laid), lambda b: b["dice"] >= least)

    return _once(_split(text), look)


def _best(passage: Column, templates: list[tuple[str, list[str]]], least: float) -> Column:
    """Score and name of the template nearest to a passage (null where none is near enough).

    Two sets of a and b bigrams have a Dice coefficient of at most 2 min(a, b) / (a + b), so a template is compared only
    with passages whose size allows the least score.
    """
    low = min(len(b) for _, b in templates)

    def compare(pairs: Column) -> Column:
        scores = []
        for name, bigrams in templates:
            n = len(bigrams)
            fits = F.size(pairs).between(n * least / (2 - least), n * (2 - least) / least)
            scores.append(F.when(fits, F.struct(_dice(pairs, F.array(*map(F.lit, bigrams))).alias("dice"), F.lit(name).alias("license"))))
        best = F.greatest(*scores)
        return F.when(best["dice"] >= least, best)

    possible = F.length(passage) >= 2 * low * least / (2 - least)
    return F.when(possible, _once(_split(passage), lambda w: F.when(F.size(w) > low * least / (2 - least), _once(_pairs(w), compare))))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """doc_id with licenses (sorted names), license (the nearest one) and dice (its score) of every row.

    Each line is compared with each template, and so is the paragraph it stands in when that has several lines. Passages of a
    template's length are compared wherever they stand: inside a line, or over the lines of a comment.
    A text without a near passage, an empty or a null one has an empty list and null for the others. Of
    equally near licences the last by name is the nearest.
    """
    listed = [(name, text) for name, texts in (templates or TEMPLATES).items() for text in texts]
    known = [(name, _bigrams(text)) for name, text in listed]
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    telling = signature([bigrams for _, bigrams in known], least)
    tells = lambda part: reduce(or_, (part.contains(w) for w in telling))
    lines = F.split(text, "\n")
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: p.contains("\n"))
    alone = F.filter(F.transform(F.filter(F.concat(lines, paragraphs), tells), lambda p: _best(p, known, least)), lambda b: b.isNotNull())
    found = F.when(tells(text), F.concat(alone, _inside(text, listed, telling, least))).otherwise(F.array().cast("array<struct<dice:double,license:string>>"))
    return (docs.select("doc_id", found.alias("found"))
            .select("doc_id", F.array_sort(F.array_distinct("found.license")).alias("licenses"),
                    F.array_max("found")["license"].alias("license"), F.array_max("found")["dice"].alias("dice")))
