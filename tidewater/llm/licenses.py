"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A paragraph is a line together with the lines it was wrapped over.  A sparse
logistic regression on word n-grams names its licence family.  Its least certain answers count as unknown, by a bound calibrated on
paragraphs the model has not seen.  A family is reported only when the paragraph
also holds most words of one of that family's templates; other notices of licences
and rights are reported as unknown.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

SLOTS = 1 << 14
#: Share of a template's words a paragraph must hold.
CONFIRM_FROM = 0.6
OTHER, UNKNOWN = "none", "unknown"

#: Usual short notices of each family, and the openings of the long ones.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Apache Software License 2.0",
        "Lizenziert unter der Apache-Lizenz, Version 2.0",
        "Publié sous la licence Apache, version 2.0",
        "Publicado bajo la licencia Apache, versión 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU GPL version 2 or later",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "under the terms of the GNU Lesser General Public License",
    ],
    "mit": [
        "Released under the MIT License",
        "Veröffentlicht unter der MIT-Lizenz",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mozilla": [
        "Subject to the terms of the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "reserved-rights": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}
#: Made-up notices that belong to no family.
UNEXPLAINED = [
    "Licensed under the terms of the accompanying file",
    "Released under the Sample Community License 1.1",
    "Distributed under a proprietary license",
    "Copyright 2024 by the authors",
    "Copyright (c) 2019 Sample Press",
    "© 2021 Sample Press",
    "No part of this text may be copied without written permission of the publisher",
    "See the LICENSE file for the terms of use",
    "SPDX-License-Identifier: LicenseRef-Sample",
]
#: A notice that no family explains holds one of these.
NOTICE_WORDS = [
    "©", "copyright", "copyrighted", "licence", "licenced", "license", "licensed", "permission", "permitted", "proprietary",
    "redistribution", "reserved", "rights", "spdx-license-identifier",
]
#: Made-up paragraphs that grant nothing, some in the words of licences.
ORDINARY = [
    "The driver showed the officer a valid licence and drove on",
    "She asked for permission to leave the room early",
    "This version of the story was released in the spring",
    "The general public was invited to the opening of the museum",
    "He works under the bridge with two other people",
    "The city granted the club a license to sell drinks",
    "In the morning the water of the lake is cold and clear",
    "Use the source code of the example and change it as you like",
    "Version 3 of the plan was sent to all members of the board",
    "A copy of the letter is kept in the library of the town",
    "The common good was the subject of his creative work",
    "All forms are free of charge at the front desk",
    "Terms and conditions of the sale are on the back of the ticket",
    "Distribution of food and clothes starts at noon",
    "It is not known when the next train will come",
    "Software helps the hospital to plan its work",
    "The pilot lost his license after the accident",
    "Nobody may fish here without a license",
    "You need a license for this kind of work",
    "Human rights are taught at this school",
    "The best seats are reserved for guests of the house",
    "Smoking is not permitted in this building",
]


@dataclass
class LicenseModel:
    """``certain_from`` is the least probability that still names a family."""

    steps: PipelineModel
    families: list[str]
    certain_from: float


#: Words, numbers such as 2.0, names joined by hyphens, and the copyright sign.
_WORD = r"©|[^\W_]+(?:[.-][^\W_]+)*"


#: A line break inside a sentence, with the comment mark that may open the next line.
_WRAP = r"""\n(?<=[\p{L}\p{N},)"'-][ \t\r]{0,2}\n)[ \t]*(?:(?:#+|//+|\*+|--+|;+|>+)[ \t]+)?(?=[\p{Ll}\p{N}("'])"""


def _mentions(text: F.Column, words: list[str]) -> F.Column:
    """Whether a text holds one of the words, also inside others: a cheap test before it is cut up."""
    shortest = [word for word in words if not any(other != word and other in word for other in words)]
    return F.exists(F.array(F.lower(text)), lambda lower: reduce(or_, [lower.contains(word) for word in shortest]))


def _words(text: F.Column) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit("(?U)" + _WORD), F.lit(0))


def template_words(template: str) -> list[str]:
    return re.findall(_WORD, template.lower())


def _features(rows: DataFrame) -> DataFrame:
    """Words and pairs of neighbouring words."""
    later = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.zip_with("words", later, lambda a, b: F.concat_ws(" ", a, b))
    return rows.withColumn("ngrams", F.concat("words", pairs))


def train_licenses(spark: SparkSession, templates: dict[str, list[str]] = TEMPLATES, ordinary: list[str] = ORDINARY) -> LicenseModel:
    """Fit on the templates with one word left out at a time, so that notices may differ from them.

    Every fifth variant is kept back: the bound for certain answers lies halfway
    between what these and what the ordinary paragraphs kept back reach.
    """
    families = [OTHER, *sorted(templates), UNKNOWN]
    taught = templates | {OTHER: ordinary, UNKNOWN: UNEXPLAINED}
    rows = [(float(i), text) for i, name in enumerate(families) for text in taught[name]]
    texts = spark.createDataFrame(rows, "label double, text string").withColumn("words", _words(F.col("text")))
    left_out = texts.select("label", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
    variants = left_out.withColumn("words", F.filter("words", lambda word, i: i + 1 != F.col("at")))
    variants = _features(variants).withColumn("back", F.pmod(F.xxhash64("label", "words"), F.lit(5)) == 0)
    steps = Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=SLOTS, binary=True),
        LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=60),
    ]).fit(variants.where("not back").coalesce(1))
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(templates)))
    reached = steps.transform(variants.where("back")).select("label", best.alias("best"))
    low, high = reached.agg(
        F.percentile(F.when(F.col("label").between(1, len(templates)), F.col("best")), F.lit(0.05)), F.max(F.when(F.col("label") == 0, F.col("best")))
    ).first()
    return LicenseModel(steps, families, ((low or 1.0) + (high or 0.0)) / 2)


def scan_licenses(docs: DataFrame, model: LicenseModel, templates: dict[str, list[str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice of a licence or of rights: paragraph number, family, probability, likeness and text.

    For the family ``unknown`` the probability is that of being a notice at all,
    and the likeness is 0.  Paragraphs are counted from 0; a line that goes on in the
    next one is joined with it by a blank.  Null and empty texts have none; repeated
    rows are reported once each.
    """
    telling = sorted({*telling_words(templates), *NOTICE_WORDS})
    paragraphs = F.split(F.regexp_replace(F.col(text_col), F.lit(_WRAP), F.lit(" ")), "\n")
    lines = docs.where(_mentions(F.col(text_col), telling)).select(F.col(id_col), F.posexplode(paragraphs).alias("paragraph", "notice"))
    lines = lines.where(_mentions(F.col("notice"), telling)).withColumn("words", _words(F.col("notice")))
    lines = lines.where(F.arrays_overlap("words", F.array(*map(F.lit, telling))))
    scored = model.steps.transform(_features(lines))
    families = F.array(*map(F.lit, model.families))
    chances = vector_to_array("probability")
    named = scored.withColumn("notice_chance", 1 - chances[0]).withColumn("probability", F.array_max(chances)).withColumn(
        "family", families[F.col("prediction").cast("int")]
    )
    likeness = F.lit(0.0)
    for family, texts in sorted(templates.items()):
        held = [_held(text) for text in texts]
        likeness = F.when(F.col("family") == family, F.greatest(*held, F.lit(0.0))).otherwise(likeness)
    explained = (F.col("probability") >= model.certain_from) & (F.col("likeness") >= CONFIRM_FROM)
    general = F.arrays_overlap("words", F.array(*map(F.lit, NOTICE_WORDS)))
    return named.withColumn("likeness", likeness).withColumn("explained", explained).where(
        F.col("explained") | (general & (F.col("notice_chance") >= 0.5))
    ).select(
        id_col, "paragraph",
        F.when(F.col("explained"), F.col("family")).otherwise(UNKNOWN).alias("family"),
        F.when(F.col("explained"), F.col("probability")).otherwise(F.col("notice_chance")).alias("probability"),
        F.when(F.col("explained"), F.col("likeness")).otherwise(0.0).alias("likeness"),
        "notice",
    )


def telling_words(templates: dict[str, list[str]]) -> list[str]:
    """The longest words of each template, just enough that no paragraph without them can confirm it."""
    found = set()
    for template in (text for texts in templates.values() for text in texts):
        words = sorted(set(template_words(template)), key=lambda word: (-len(word), word))
        found.update(words[: len(words) - math.ceil(CONFIRM_FROM * len(words)) + 1])
    return sorted(found)


def _held(template: str) -> F.Column:
    """Share of the template's distinct words that column ``words`` holds."""
    words = F.array(*map(F.lit, sorted(set(template_words(template)))))
    return F.size(F.array_intersect(words, F.col("words"))) / F.size(words)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every notice of a licence or of rights in the documents, with its family."""
    return scan_licenses(read_table(spark, root, "documents"), train_licenses(spark))
