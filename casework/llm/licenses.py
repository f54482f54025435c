"""Licence statements in texts: a trained paragraph classifier, confirmed by templates.

A sparse logistic regression over word n-grams (one to three words) tells licence
families apart.  It learns from notices, every usual wording combined with every name of
a licence, and from notices that name no known licence, which make up the class
``unknown``, and from ordinary sentences about driving licences and the like, which are no
notices and give no row.  Wordings left out of the training calibrate the probability from which a
family is believed; below it the paragraph is ``unknown`` too.  A prediction counts as
confirmed when the paragraph holds most of the word pairs of one of the family's names
or of a passage of its licence text; such passages are training examples too.

Only n-grams with a telling word are features.  Names made of ordinary words (MIT is
German for with) are telling as phrases only.  A paragraph without a telling word has
nothing that speaks for a licence, so it is passed over, and the heavier steps see few
rows.  Telling words are fixed, so what is found in a text never depends on the other
texts.  Everything runs on Spark's own expressions and Spark ML.

Source files and package manifests name licences by their short identifiers, often several
at once.  A paragraph that joins licences by ``and`` or ``or`` is judged in parts, one for each.

A paragraph ends at a blank line, at a line end that also ends a sentence, and before a line
that starts a notice or a name, so wrapped names stay whole and neighbouring notices apart.
NULL and empty texts have no paragraphs, so they give no row.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of a name's word pairs that confirms a prediction.
CONFIRMED = 0.6
UNKNOWN = "unknown"
#: The class of sentences that are no licence statements.
NONE = "none"

#: Common names of licences by family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license", "Apache Software License", "Apache-2.0", "Apache 2.0"],
    "mit": ["MIT License", "MIT license terms", "the MIT/X11 License", "Expat (MIT) License", "MIT"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "new BSD license", "BSD-style license", "BSD-3-Clause", "BSD-2-Clause"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL v3", "GPL-2.0 or later", "GPL-3.0-only", "GPL-2.0-or-later", "GPL"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "GNU LGPL v3", "LGPL-2.1-only", "LGPL-3.0-or-later"],
    "agpl": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "mpl": ["Mozilla Public License, Version 2.0", "Mozilla Public License 1.1", "MPL 2.0", "MPL-2.0"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC BY 3.0", "CC-BY-4.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "CC BY-SA 3.0", "CC-BY-SA-4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC BY-NC 3.0", "CC-BY-NC-4.0"],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0", "Creative Commons Zero", "CC0-1.0"],
    UNKNOWN: ["accompanying agreement", "vendor's own license", "site license", "license of your employer", "terms of use",
              "commercial license", "end user license agreement", "license", "LicenseRef-Vendor", "SEE LICENSE IN LICENSE.txt"],
}
#: Usual wordings of a notice; every fourth is kept for calibration.
WORDINGS = ["Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.", "Distributed under {}",
            "This program is free software under the terms of the {}.", "See the {} for details.", "Available under a {}.",
            "{}", "You may use this file under the {}.", "License: {}", "The code is covered by the {}.", "Published under the {}.",
            "// SPDX-License-Identifier: {}", '"license": "{}",', "license = '{}'", "# SPDX-License-Identifier: {}"]

#: Sentences with a word that may speak for a licence, but that say nothing about the use of a text or program.
SENTENCES = ["You need a driving license to rent a car.", "She renewed her driver's license last week.", "He lost his license after the accident.",
             "The license plate was covered with mud.", "Ask a licensed electrician to check the wires.", "A fishing licence costs twenty pounds.",
             "The bar lost its liquor license.", "Our nurses are licensed by the state.", "The pilot holds a commercial pilot license.",
             "Drivers must carry a valid license.", "The council licensed three new taxis.", "The TV licence fee went up again.",
             "They applied for a marriage license.", "Hunting without a licence is forbidden.", "The doctor was licensed to practise in two countries.",
             "The bank received its license from the regulator.", "Show your license at the desk.", "The gnu grazes on the plains.",
             "A herd of gnu crossed the river.", "Licensing of new casinos was stopped.", "He got a licence to drive a bus.", "The shop is licensed to sell alcohol."]

#: Characteristic passages of the licence texts and their standard headers, by family.
PASSAGES = {
    "apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
               "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation",
            "may be used to endorse or promote products derived from this software without specific prior written permission"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation",
            "The GNU General Public License is a free, copyleft license for software and other kinds of works"],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
             "as published by the Free Software Foundation",
             "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License"],
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
             "as published by the Free Software Foundation",
             "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
             "specifically designed to ensure cooperation with the community in the case of network server software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "If a copy of the MPL was not distributed with this file, You can obtain one at"],
    "cc-by": ["You are free to copy and redistribute the material in any medium or format for any purpose, even commercially"],
    "cc-by-sa": ["If you remix, transform, or build upon the material, you must distribute your contributions under the same license as the original"],
    "cc-by-nc": ["You may not use the material for commercial purposes"],
    "cc0": ["has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"],
}
#: Line ends at which a paragraph ends; each match is one line end.
BREAK = (r"(?i)(?<=[.!?][ \t\r]{0,3})\n|\n(?=[ \t\r]*(?:\n|$))|(?<=\n[ \t\r]{0,9})\n|\n(?=[ \t*#/-]*(?:(?:licen[cs]ed|released|distributed|published|available) under"
         r"|licen[cs]e:|permission is|redistribution|this (?:program|library|work|source|software) is|(?:gnu|mit|apache|bsd|mozilla|creative commons|cc0?)\b))")

#: Where a paragraph that names several licences is cut.
_NAME = r"(?:the )?(?:gnu|mit|apache|[al]?gpl|bsd|mpl|mozilla|creative commons|cc0|cc[- ]by)\b"
JOINED = rf"(?i)(?<=\b(?:mit|apache|gpl|bsd|mpl|cc0|licen[cs]e|clause|later|only|v[1-4]|[0-9]\.[0-9])[)]?)(?:,? (?:and|or|and/or) | ?/ ?)(?={_NAME})"

#: Names that are telling as phrases only, and the word that stands for each.
PHRASES = {
    r"\bmit(?=(?:\W+x11)?\W+(?:software\W+)?licen[cs])|(?<=\bunder |\bunder the |\blicen[cs]e: )mit\b(?=\W*(?:$|[.,;)]))|(?<=\bexpat \()mit\b"
    r"|(?<=\blicen[cs]e(?:-identifier)?[\"']{0,1} ?[:=] ?[\"']{0,1})mit\b|^\W*mit\W*$": "mitlicense",
    r"\bapache(?=\W+(?:software\W+)?licen[cs]|\W+(?:v|version\W+)?[12]\.[01]\b)": "apachelicense",
    r"\bmozilla\W+public\b": "mozillapublic",
    r"\bcreative\W+commons\b": "creativecommons",
    r"\bcc\W?by\b": "ccby",
    r"\b([al]?gpl)v(?=[0-9])": "$1 v",
    r"\bhereby\W+granted\b": "herebygranted",
    r"\b(?:source and binary forms|source code must retain|binary form must reproduce|endorse or promote products)\b": "redistributionterms",
    r"\b(?:above copyright notice|without restriction, including)\b": "copyrightterms",
    r"\bredistribute the material\b": "sharematerial",
    r"\bbuild upon the material\b": "adaptmaterial",
    r"\bthe material for commercial\b": "sellmaterial",
    r"\bdedicated the work\b": "dedicatedwork",
}
#: Words that speak for a licence wherever they stand.
TELLING = ["license", "licence", "sublicense", "licensed", "licenced", "licenses", "licences", "licensing", "gnu", "gpl", "lgpl", "agpl", "bsd", "mpl", "cc0",
           *(word for word in PHRASES.values() if word.isalpha())]
#: What every text with a telling word holds; a quick first look.
CANDIDATE = r"licen[cs]|gpl|\b(?:gnu|bsd|mpl|cc0|mit|apache|mozilla|creative|cc\W?by)\b" \
    r"|hereby\W+granted|source and binary forms|source code must|binary form must|endorse or promote|copyright notice|without restriction|the material|dedicated the work"


def literal_table(spark: SparkSession, rows: list[dict], shape: str) -> DataFrame:
    """A small table written into the query itself."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{shape}>>")))


def words_of(text: Column) -> Column:
    """Lower-cased words; versions such as 2.0 stay whole, and a phrase of :data:`PHRASES` is one word."""
    text = F.regexp_replace(F.lower(text), r"\s+", " ")
    for phrase, word in PHRASES.items():
        text = F.regexp_replace(text, phrase, word)
    return F.regexp_extract_all(text, F.lit(r"([a-z0-9]+(?:\.[0-9]+)*)"), 1)


def ngrams_of(words: str, telling: str) -> Column:
    """Distinct n-grams of one to three words that hold at least one of the ``telling`` words."""
    return F.expr(f"""array_distinct(flatten(transform(array(1, 2, 3), n -> transform(
        filter(transform({words}, (w, i) -> slice({words}, i + 1, n)), g -> size(g) = n and arrays_overlap(g, {telling})),
        g -> concat_ws(' ', g)))))""")


def notices(spark: SparkSession) -> DataFrame:
    """(family, held_out, words) of every wording with every name, and of every passage in several wordings."""
    rows = [{"family": family, "held_out": place % 4 == 3, "text": wording.format(name)}
            for family, names in NAMES.items() for name in names for place, wording in enumerate(WORDINGS)]
    rows += [{"family": family, "held_out": False, "text": wording.format(passage)}
             for family, passages in PASSAGES.items() for passage in passages for wording in ("{}", "{}.", "# {}", "{}:")]
    rows += [{"family": NONE, "held_out": False, "text": sentence} for sentence in SENTENCES]
    return literal_table(spark, rows, "family: string, held_out: boolean, text: string").withColumn("words", words_of(F.col("text")))


def line_of(parts: Column, at: Column) -> Column:
    """The line on which part ``at`` starts: one line end before each part, and those within the earlier parts."""
    within = lambda part: F.length(part) - F.length(F.replace(part, F.lit("\n"), F.lit("")))
    return at + F.aggregate(F.slice(parts, F.lit(1), at), F.lit(0), lambda lines, part: lines + within(part))


class LicenseModel:
    """The fitted classifier as tables of weights, and its threshold."""

    def __init__(self, spark: SparkSession):
        self.telling = F.array(*map(F.lit, TELLING))
        rows = notices(spark).withColumn("telling", self.telling).withColumn("ngrams", ngrams_of("words", "telling"))
        self.families = sorted([*NAMES, NONE])
        rows = rows.withColumn("label", (F.array_position(F.array(*map(F.lit, self.families)), F.col("family")) - 1).cast("double"))
        training = rows.filter("not held_out")
        counter: CountVectorizerModel = CountVectorizer(inputCol="ngrams", outputCol="features", binary=True, minDF=2).fit(training)
        classifier = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60)
        model: LogisticRegressionModel = classifier.fit(counter.transform(training))
        weights = [{"ngram": ngram, "weights": [float(w) for w in model.coefficientMatrix.toArray()[:, place]]}
                   for place, ngram in enumerate(counter.vocabulary)]
        self.weights = literal_table(spark, [row for row in weights if any(row["weights"])], "ngram: string, weights: array<double>")
        self.intercepts = [float(value) for value in model.interceptVector]
        left = self.probabilities(rows.filter("held_out").select(F.monotonically_increasing_id().alias("id"), "family", "ngrams"), ["id", "family"])
        strangers = left.filter(F.col("family") == UNKNOWN).agg(F.max(F.when(~F.col("predicted").isin(UNKNOWN, NONE), F.col("probability")))).first()[0]
        self.threshold = min(0.9, max(0.5, strangers or 0.0))

    def probabilities(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Best family and its probability for each row with ``ngrams``."""
        sums = [F.sum(F.coalesce(F.col("weights")[place], F.lit(0.0))) + self.intercepts[place] for place in range(len(self.families))]
        scored = (rows.select(*keys, F.explode("ngrams").alias("ngram")).join(F.broadcast(self.weights), "ngram", "left")
                  .groupBy(*keys).agg(*(value.alias(f"w{place}") for place, value in enumerate(sums))))
        odds = F.array(*(F.struct(F.col(f"w{place}").alias("odds"), F.lit(family).alias("family")) for place, family in enumerate(self.families)))
        total = sum((F.exp(F.col(f"w{place}") - F.col("best.odds")) for place in range(len(self.families))), F.lit(0.0))
        return scored.withColumn("best", F.array_max(odds)).select(*keys, F.col("best.family").alias("predicted"), (1 / total).alias("probability"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements: (id, paragraph, text, family, probability, template_match, confirmed).

    A paragraph that names several licences has a row for each.  ``paragraph`` is the line, counted from 0, on which it starts; ``template_match`` is the largest share of a
    name's word pairs found in the paragraph.
    """
    spark = docs.sparkSession
    model = LicenseModel(spark)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = (texts.filter(F.lower("text").rlike(CANDIDATE))
             .select("row", "id", F.split("text", BREAK).alias("parts"))
             .select("row", "id", F.inline(F.filter(F.transform("parts", lambda part, at: F.struct(at.alias("at"), part.alias("text"))),
                                                    lambda part: F.lower(part["text"]).rlike(CANDIDATE))), "parts")
             .select("row", "id", line_of(F.col("parts"), F.col("at")).alias("paragraph"), "text")
             .select("*", F.posexplode(F.split("text", JOINED)).alias("part", "statement"))
             .withColumn("words", words_of(F.col("statement"))).withColumn("telling", model.telling)
             .filter(F.arrays_overlap("words", "telling")).withColumn("ngrams", ngrams_of("words", "telling")))
    keys = ["row", "id", "paragraph", "part", "text", "words"]
    family = F.when(F.col("probability") > model.threshold, F.col("predicted")).otherwise(UNKNOWN)
    found = model.probabilities(lines, keys).filter(F.col("predicted") != NONE).withColumn("family", family)
    pairs = lambda words: F.expr(f"filter(transform({words}, (w, i) -> concat_ws(' ', slice({words}, i + 1, 2))), (p, i) -> i + 1 < size({words}))")
    names = literal_table(spark, [{"family": family, "name": name} for family in NAMES if family != UNKNOWN for name in NAMES[family] + PASSAGES[family]],
                          "family: string, name: string").withColumn("name_words", words_of(F.col("name")))
    names = names.withColumn("pairs", F.when(F.size("name_words") > 1, pairs("name_words")).otherwise(F.col("name_words")))
    templates = names.select("family", F.array_distinct("pairs").alias("pairs")).groupBy("family").agg(F.collect_list("pairs").alias("templates"))
    share = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, F.col("found"))) / F.size(t)))
    return (found.withColumn("found", F.concat(pairs("words"), "words")).join(F.broadcast(templates), "family", "left")
            .withColumn("template_match", F.coalesce(share, F.lit(0.0)))
            .select(F.col("id").alias(id_col), "paragraph", "text", "family", "probability", "template_match",
                    (F.col("template_match") >= CONFIRMED).alias("confirmed")))
