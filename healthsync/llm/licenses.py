"""Finding licence notices with a trained paragraph classifier, in DataFrame functions only.

Logistic regression over word n-grams names the licence family of a paragraph
or calls it unknown. Notices are often wrapped, so a line that mentions a
licence is judged alone and together with the lines around it. How sure it must be is calibrated on paragraphs of the
corpus that carry no notice. A comparison with the family's own names then
confirms the prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthsync.llm.common import let, row_key, sample_rows, whole_text
from healthsync.session import materialize

# Names of licences as notices give them, and the sentences that licence texts begin with, by SPDX identifier.
FAMILIES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache-2.0", "Apache 2.0 license"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 license", "CC0 1.0 Universal public domain license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0 license", "GPLv2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0 license", "GPLv3 license"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0 license", "LGPLv3 license"],
    "MIT": ["MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL-2.0 license"],
}
# How notices bring in a licence's name.
PHRASES = ["{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
           "Distributed under the terms of the {}. See LICENSE for details.", "This project is available under the {}, see below."]
# The notices that source files usually carry.
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
FILE_NOTICES = [
    (GNU_NOTICE.format("GNU General Public License", 2), "GPL-2.0"),
    (GNU_NOTICE.format("GNU General Public License", 3), "GPL-3.0"),
    (GNU_NOTICE.format("GNU Lesser General Public License", 3), "LGPL-3.0"),
    (GNU_NOTICE.format("GNU Affero General Public License", 3), "AGPL-3.0"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
     "License. You may obtain a copy of the License at", "Apache-2.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met:", "BSD"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     'files (the "Software"), to deal in the Software without restriction, including without limitation the rights', "MIT"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at", "MPL-2.0"),
]
# Notices without a known family.
OTHERS = ["All rights reserved.", "Licensed under the terms of our own license agreement.", "You need a driving license.",
          "This software is licensed to the customer under a commercial license.", "Released under an open license.",
          "See the license file.", "The general public may enter with a license, version or permission.", "Copyright notice."]
UNKNOWN = "unknown"
# Every name above appears with one of these, so a paragraph with none of them can't be confirmed.
SIGNAL = r"(?i)licen[cs]e|permission is hereby|redistribution and use|CC[ -]BY|A?GPL|Apache-2|MPL-"
MAX_NEGATIVES = 2_000  # paragraphs of the corpus that train and calibrate the unknown class
CONFIRMED = 0.8  # share of a name's word pairs that a paragraph must hold
BEFORE, AFTER = 1, 2  # lines around a line that are judged with it


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _ngrams(words: Column, n: int) -> Column:
    grams = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.when(F.size(words) >= n, grams).otherwise(F.array().cast("array<string>"))


def _features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("grams", let(_words(F.col("paragraph")), lambda w: F.concat(w, _ngrams(w, 2), _ngrams(w, 3))))


def _rows(spark: SparkSession, rows: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    values = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows])
    return spark.range(1).select(F.inline(values))


def train_licenses(paragraphs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the least probability at which it names a family.

    Half of a bounded sample of the corpus's ``paragraph`` values trains the
    unknown class; the other half sets the least probability above all that
    the classifier gives them.
    """
    spark = paragraphs.sparkSession
    classes = [UNKNOWN, *FAMILIES]
    notices = [(phrase.format(name), family) for family, names in FAMILIES.items() for name in names for phrase in PHRASES]
    notices += [notice for notice in FILE_NOTICES for _ in PHRASES]
    notices += [(text, UNKNOWN) for text in OTHERS for _ in PHRASES]
    hash_ = F.xxhash64("paragraph")
    plain = materialize(paragraphs.filter(~F.col("paragraph").rlike(SIGNAL)).distinct().orderBy(hash_).limit(MAX_NEGATIVES)
                        .withColumn("family", F.lit(UNKNOWN)), "license-negatives")
    training = _rows(spark, notices, ("paragraph", "family")).unionByName(plain.filter(hash_ % 2 == 0))
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=2 ** 14, binary=True),
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40)]).fit(
        materialize(_features(training).withColumn("label", label).coalesce(1), "license-training"))  # bounded rows
    surest = (model.transform(_features(plain.filter(hash_ % 2 != 0)))
              .select(F.array_max(F.slice(vector_to_array("probability"), 2, len(FAMILIES))).alias("p")).agg(F.max("p")).first()[0])
    return model, max(0.5, min(surest or 0.0, 0.9))


def _candidates(text: Column) -> Column:
    """Each line that mentions a licence, alone and, if it has neighbours, with the lines around it."""
    def around(lines: Column) -> Column:
        # Lines are numbered first, so that only those of interest are joined with their neighbours.
        numbered = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("place"), line.alias("paragraph"))),
                            lambda line: line["paragraph"].rlike(SIGNAL))
        alone = F.transform(numbered, lambda line: F.struct(line["place"].alias("place"), F.lit(True).alias("alone"),
                                                            line["paragraph"].alias("paragraph")))
        wrapped = F.transform(numbered, lambda line: F.struct(
            line["place"].alias("place"), F.lit(False).alias("alone"),
            F.concat_ws(" ", *[F.get(lines, line["place"] + i) for i in range(-BEFORE, AFTER + 1)]).alias("paragraph")))
        return F.concat(alone, F.when(F.size(lines) > 1, wrapped).otherwise(F.slice(wrapped, 1, 0)))

    return let(F.split(text, "\n"), around)


def _far_from_notices(text: Column) -> Column:
    """The lines with no mention of a licence near them: the rest of a wrapped notice is no example of other text."""
    span = BEFORE + AFTER
    return let(F.split(text, "\n"), lambda lines: F.filter(lines, lambda line, i: ~F.array_join(
        F.slice(lines, F.greatest(i - span + 1, F.lit(1)), 2 * span + 1), " ").rlike(SIGNAL)))


def _each_notice_once(found: DataFrame) -> DataFrame:
    """``found`` without what lines around a notice show of it again.

    A line that names a licence by itself counts as it stands. Lines that do
    so only together count once, and not at all beside such a line.
    """
    place = Window.partitionBy("_key", "family").orderBy("place")
    span = BEFORE + AFTER
    beside = F.max("alone").over(place.rangeBetween(-span, span))
    earlier = F.count("*").over(place.rangeBetween(-span, -1))
    return found.withColumn("_again", ~F.col("alone") & (beside | (earlier > 0))).filter("not _again")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``families`` (sorted, none twice) and ``notices``.

    ``notices`` lists line number from 0 (``paragraph``), family and
    probability in page order; both lists are empty without a notice. A notice
    that is wrapped over lines counts at the first of them that mentions a
    licence. A null text counts as empty.
    """
    text = whole_text(text_col)
    spark = docs.sparkSession
    sample = sample_rows(docs.select(text.alias("text")), MAX_NEGATIVES)
    model, least = train_licenses(sample.select(F.explode(_far_from_notices(F.col("text"))).alias("paragraph")))
    found = docs.filter(text.rlike(SIGNAL)).select(
        row_key(id_col, text_col).alias("_key"), F.inline(_candidates(text))).distinct()
    probabilities = vector_to_array("probability")
    classified = (model.transform(_features(found)).withColumn("p", F.array_max(probabilities))
                  .withColumn("family", F.get(F.array(F.lit(UNKNOWN), *map(F.lit, FAMILIES)), F.col("prediction").cast("int")))
                  .filter((F.col("family") != UNKNOWN) & (F.col("p") >= least)))
    names = _rows(spark, [(family, name) for family, names in FAMILIES.items() for name in names], ("family", "name"))
    names = names.select("family", let(_words(F.col("name")), lambda w: F.array_distinct(_ngrams(w, 2))).alias("pairs"))
    names = names.groupBy("family").agg(F.collect_list("pairs").alias("names"))
    confirmed = classified.join(F.broadcast(names), "family").filter(F.exists("names", lambda pairs: F.size(
        F.array_intersect(pairs, F.col("grams"))) >= CONFIRMED * F.size(pairs)))
    notices = _each_notice_once(confirmed).groupBy("_key").agg(F.sort_array(F.collect_list(F.struct(
        F.col("place").alias("paragraph"), "family", F.col("p").alias("probability")))).alias("notices"))
    empty = F.array().cast(notices.schema["notices"].dataType)
    return (docs.select(id_col, row_key(id_col, text_col).alias("_key")).join(notices, "_key", "left")
            .withColumn("notices", F.coalesce("notices", empty))
            .select(id_col, F.array_sort(F.array_distinct(F.col("notices.family"))).alias("families"), "notices"))
