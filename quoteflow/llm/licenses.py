"""Licence notices anywhere in texts, by likeness to templates.

Texts and templates are normalised to lower-case words.  A notice is a run of words whose
set of word bigrams has a Dice coefficient of at least ``t`` with a template's set; it may
wrap over lines or stand inside a paragraph.  Where runs overlap, the closest one counts.

Such a run holds at least ``t / (2 - t)`` of the template's bigrams, which bounds its length
and the words a text must have.  Most texts lack these words and are passed over.

Everything runs on built-in functions; the template list is fixed and small, and nothing is
shuffled.

Defined cases: a missing or empty text has no notices; single words are never notices;
repeated rows are reported each; of equally like templates the one with the longer run, then
the first by name counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.common import id_and_text

#: Notices as works commonly carry them, by SPDX identifier where there is one.  Whole licence
#: texts are known by the paragraphs that tell them apart.
TEMPLATES = (
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
                   "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    # A notice that names no version; one that does is as like its own template, over a longer run.
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.'),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("all-rights-reserved", "All rights reserved."),
)
LEAST_DICE = 0.8


_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BETWEEN_WORDS), lambda w: w != "")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _template(name: str, notice: str, least_dice: float) -> Column:
    """A template's bigrams and words, and what a run, or a text with one, must have of them."""
    words = re.findall(r"[^\W_]+", notice.lower())
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
    share = least_dice / (2 - least_dice)
    least = max(1, ceil(len(pairs) * share - 1e-9))
    # Each missing bigram takes at most one word with it, as a template's bigrams are linked.
    return F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("pairs"),
                    F.array(*map(F.lit, sorted(set(words)))).alias("words"), F.lit(least).alias("least_pairs"),
                    F.lit(len(set(words)) - (len(pairs) - least)).alias("least_words"),
                    F.lit(floor(len(pairs) / share + 1e-9)).alias("longest"))


def _runs(pairs: Column, template: Column, least_dice: float) -> Column:
    """For each place where a run like the template can begin, the closest run from there."""
    def closest(hits: Column, hit: Column, i: Column) -> Column:
        # A run begins and ends with bigrams of the template: others only make it less like.
        ends = F.filter(F.slice(hits, i + template["least_pairs"], template["longest"]),
                        lambda end: end["at"] < hit["at"] + template["longest"])

        def measured(end: Column) -> Column:
            length = end["at"] - hit["at"] + 1
            own = F.array_distinct(F.slice(pairs["pair"], hit["at"] + 1, length))
            return _bound(own, lambda own: F.struct(
                (-2 * F.size(F.array_intersect(own, template["pairs"])) / (F.size(own) + F.size(template["pairs"])))
                .alias("unlike"), (-length).alias("shortness"), template["license"].alias("license"),
                hit["at"].alias("start"), end["at"].alias("end"), hit["line"].alias("line")))

        return F.array_min(F.transform(ends, measured))

    hits = F.filter(pairs, lambda pair: F.array_contains(template["pairs"], pair["pair"]))
    return _bound(hits, lambda hits: F.filter(F.transform(hits, lambda hit, i: closest(hits, hit, i)),
                                              lambda run: run["unlike"] <= -least_dice))


def _apart(runs: Column) -> Column:
    """The closest runs that do not overlap."""
    def add(kept: Column, run: Column) -> Column:
        met = F.exists(kept, lambda k: (k["start"] <= run["end"]) & (run["start"] <= k["end"]))
        return F.when(met, kept).otherwise(F.concat(kept, F.array(run)))

    return _bound(F.sort_array(runs), lambda runs: F.aggregate(runs, F.slice(runs, 1, 0), add))


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                    least_dice: float = LEAST_DICE) -> DataFrame:
    """``doc_id, line, license, dice``: each notice, the line it begins on, from 0, and its closest template."""
    known = F.array(*(_template(name, notice, least_dice) for name, notice in templates))
    vocabulary = F.array_distinct(F.flatten(known["words"]))
    possible = _bound(F.array_intersect(F.split(F.lower("text"), _BETWEEN_WORDS), vocabulary), lambda own: F.filter(
        known, lambda t: F.size(F.array_intersect(own, t["words"])) >= t["least_words"]))

    placed = F.flatten(F.transform(F.split("text", "\n"), lambda text, line: F.transform(
        _words(text), lambda word: F.struct(word.alias("word"), line.alias("line")))))
    pairs = _bound(placed, lambda placed: F.transform(
        F.slice(placed, F.lit(1), F.greatest(F.size(placed) - 1, F.lit(0))), lambda first, at: F.struct(
            F.concat_ws(" ", first["word"], F.get(placed, at + 1)["word"]).alias("pair"), first["line"].alias("line"),
            at.alias("at"))))
    notices = _bound(pairs, lambda pairs: _apart(F.flatten(F.transform(
        "possible", lambda template: _runs(pairs, template, least_dice)))))
    texts = id_and_text(docs).withColumn("possible", possible).where(F.size("possible") > 0)
    return texts.select("doc_id", F.explode(notices).alias("notice")).select(
        "doc_id", "notice.line", "notice.license", (-F.col("notice.unlike")).alias("dice"))
