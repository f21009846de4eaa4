"""Find licence notices by voting on the diagonals of shared word runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import NON_ALPHANUMERIC, explode_grams, gram_hash, lower_ascii, split_words

#: Phrases whose every place counts, with the label each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Usual wordings of public licence notices, and short licences in full.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the software without "
            "restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may "
                   "obtain a copy of the License at"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            "Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("bsd-3-clause", """Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution.

Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without
specific prior written permission."""),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain
one at https://mozilla.org/MPL/2.0/."""),
]
WIDTH = 3
NEW_COLUMNS = ["scan_row", "n_words", "n_base", "first_word", "last_word", "base_labels"]
#: Most different word runs of templates that are sent to every task, about 200 bytes each.
MAX_BROADCAST_RUNS = 200_000


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, text: str = "text",
                  min_cover: float = 0.7, drift: int = 3) -> tuple[DataFrame, DataFrame]:
    """Licence notices in every whole text.

    Returns the documents without ``text`` but with ``scan_row`` (a number of
    the row), ``n_words`` and, for the fixed phrases, ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels``; and the notices found:
    ``scan_row``, ``label``, ``first_word``, ``last_word`` and ``cover``.
    Document columns with one of the new names are replaced.

    ``templates`` has a ``label`` and a ``text`` per wording to look for; by
    default they are ``TEMPLATES``.  Rows without either are ignored, as are
    wordings of fewer than three words.

    All runs of three words are joined with the templates' runs by hash.  A
    copied notice puts its runs on one diagonal, the offset between text and
    template; added or missing words shift it a little.  Runs are counted per
    diagonal, diagonals up to ``drift`` words apart are merged, and a span
    counts when it shows at least ``min_cover`` of the template's runs, each
    compared word by word.  NULL and empty texts have no words and no notice.
    """
    if templates is None:
        known = [F.struct(F.lit(label).alias("label"), F.lit(wording).alias("text"))
                 for label, wording in TEMPLATES]
        templates = docs.sparkSession.range(1).select(F.inline(F.array(*known)))
    runs = materialize(_template_runs(templates))
    if runs.count() <= MAX_BROADCAST_RUNS:
        runs = F.broadcast(runs)
    kept = [c for c in docs.columns if c not in (text, *NEW_COLUMNS)]
    words = split_words(lower_ascii(F.col(text)), NON_ALPHANUMERIC)
    texts = docs.select(F.monotonically_increasing_id().alias("scan_row"), F.struct(
        *(f"`{c}`" for c in kept)).alias("record"), words.alias("words"))
    # every row keeps one start even without words, so that no document is lost
    starts = explode_grams(
        texts.withColumn("padded", F.when(F.size("words") == 0, F.array(F.lit(""))).otherwise(
            F.col("words"))), "padded", 1)
    hits = materialize(
        starts.select("scan_row", "record", "at", F.size("words").alias("n_words"),
                      _phrase_at("words").alias("phrase"), gram_hash("words", WIDTH).alias("gram"),
                      "words")
        .join(runs, "gram", "left")
        .withColumn("places", F.when(
            F.col("places").isNotNull()
            & (F.slice("words", F.col("at") + 1, WIDTH) == F.col("template_run")),
            F.col("places")))
        .where("at = 0 or phrase is not null or places is not null")
        .select("scan_row", F.when(F.col("at") == 0, F.col("record")).alias("record"),
                "at", "n_words", "phrase", "places"))
    base = F.col("phrase").isNotNull()
    place = F.when(base, F.col("at"))
    found = hits.groupBy("scan_row").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count("phrase").alias("n_base"),
        F.min(place).cast("long").alias("first_word"), F.max(place).cast("long").alias("last_word"),
        F.array_sort(F.collect_set("phrase")).alias("base_labels"))
    records = hits.where("at = 0").select("scan_row", "record")
    scanned = records.join(found, "scan_row").select(
        "scan_row", *(F.col("record")[c].alias(c) for c in kept),
        *(c for c in found.columns if c != "scan_row"))
    return scanned, _notices(hits, min_cover, drift)


def _notices(hits: DataFrame, min_cover: float, drift: int) -> DataFrame:
    votes = (hits.where("places is not null")
             .select("scan_row", "at", F.inline("places"))
             .withColumn("diagonal", F.col("at") - F.col("template_at")))
    diagonals = votes.groupBy("scan_row", "template", "label", "n_runs", "diagonal").agg(
        F.min("at").alias("first_word"), F.max("at").alias("last_word"),
        F.collect_set("template_at").alias("shown"))
    along = Window.partitionBy("scan_row", "template").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > drift, F.lit(True))
    return (diagonals.withColumn("new", new.cast("int"))
            .withColumn("span", F.sum("new").over(along))
            .groupBy("scan_row", "template", "label", "n_runs", "span")
            .agg(F.min("first_word").alias("first_word"),
                 (F.max("last_word") + WIDTH - 1).alias("last_word"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("shown")))).alias("n_shown"))
            .withColumn("cover", F.col("n_shown") / F.col("n_runs"))
            .where(F.col("cover") >= min_cover)
            .select("scan_row", "label", "first_word", "last_word", "cover"))


def _phrase_at(words: str) -> Column:
    """The label of the phrase that starts at word ``at``, or NULL."""
    label = F.lit(None).cast("string")
    for phrase, name in PHRASES.items():
        fits = F.lit(True)
        for i, word in enumerate(phrase.split()):
            fits = fits & F.coalesce(F.get(words, F.col("at") + i) == word, F.lit(False))
        label = F.when(fits, name).otherwise(label)
    return label


def _template_runs(templates: DataFrame) -> DataFrame:
    """One row per distinct run of words in the templates, with its places there."""
    templates = templates.select("label", "text").dropna().distinct().select(
        F.xxhash64("label", "text").alias("template"), "label", "text")
    words = split_words(lower_ascii(F.col("text")), NON_ALPHANUMERIC)
    runs = explode_grams(templates.withColumn("words", words), "words", WIDTH)
    place = F.struct("template", "label", F.col("at").alias("template_at"),
                     (F.size("words") - WIDTH + 1).alias("n_runs"))
    return (runs.groupBy(gram_hash("words", WIDTH).alias("gram"),
                         F.slice("words", F.col("at") + 1, WIDTH).alias("template_run"))
            .agg(F.collect_list(place).alias("places")))
