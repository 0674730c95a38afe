"""Find licence statements in documents and name their family, in Spark's own expressions and models.

The sentences of a paragraph go to a logistic regression over word n-grams,
trained on known statements, and are held against the statements of the family
that it names. Only sentences that are too far from every known statement to
be accepted are left out before. A paragraph that mentions licensing without
an accepted statement is of an unknown licence.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Parts of words by which a text without a known statement still mentions a licence.
CUES = ["licen", "copyright", "rights reserved", "public domain", "permission is", "redistribut", "warrant", "creative commons", "spdx", "lizen", "droits réservés"]

#: Statements by which texts are put under each licence.
STATEMENTS = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "This project is released under the Apache 2.0 license.",
        "Released under Apache 2.0.",
        "Available under the Apache License 2.0.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "This project is licensed under the terms of the MIT license.",
        "Released under MIT.",
        "Available under the MIT licence.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Released under the GPL license, version 2 or later.",
        "Released under GPL v3.",
        "Licensed under GPLv3.",
        "Available under the GNU GPL, version 2.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "Released under LGPL v3.",
        "Licensed under LGPLv3.",
        "Available under the GNU LGPL, version 2.1.",
    ],
    "agpl": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "Released under AGPL v3.",
        "Licensed under AGPLv3.",
        "Available under the GNU AGPL, version 3.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Released under BSD.",
        "Available under the BSD licence.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Released under MPL 2.0.",
        "Available under MPL 2.0.",
    ],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
        "Released under EPL 2.0.",
        "Available under the Eclipse Public License.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "Available under CC BY 4.0.",
        "Released under CC BY 4.0.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "Available under CC BY-SA 4.0.",
        "Released under CC BY-SA 4.0.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "Available under CC BY-ND 4.0.",
        "Released under CC BY-ND 4.0.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0",
        "Available under CC BY-NC-SA 4.0.",
        "Released under CC BY-NC-SA 4.0.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0",
        "Available under CC BY-NC-ND 4.0.",
        "Released under CC BY-NC-ND 4.0.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "Available under CC BY-NC 4.0.",
        "Released under CC BY-NC 4.0.",
    ],
    "public-domain": [
        "This work has been dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
        "Dedicated under CC0 1.0.",
        "Released under CC0 1.0.",
        "Available under CC0.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright 2020 by the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the copyright holder.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
    UNKNOWN: [
        "Her driving licence was renewed last year.",
        "The city issues a fishing license to every visitor.",
        "The council may revoke the license of a restaurant.",
        "The seller gives a warranty of two years on all parts.",
        "Copyright law differs between countries.",
        "Licensed under the terms agreed with the publisher.",
        "The license fee is due in January.",
        "See the license for details.",
        "Distributed under the terms of the Artistic License 2.0.",
        "Licensed under the European Union Public Licence.",
        "Released under the zlib license.",
        "Available under the Open Database License.",
        "A court issued a search warrant on Monday.",
        "This text is distributed under its own license.",
        "All people have the same rights.",
        "The rights of all workers are protected by law.",
        "All seats are reserved.",
        "The film was released under a new title.",
        "Tickets are available under this number.",
        "She studied at MIT.",
        "The prisoner was released under supervision.",
        "Alle haben die gleichen Rechte.",
        "Tous les citoyens ont des droits.",
        "Todos los ciudadanos tienen derechos.",
    ],
}


#: Words that decide between licences with otherwise equal statements. A passage with one states no licence whose statements lack it.
DECIDING = ["affero", "agpl", "lesser", "lgpl", "sa", "sharealike", "nd", "noderivatives", "noderivs", "nc", "noncommercial", "eclipse", "epl", "mozilla", "mpl", "apache", "mit", "bsd", "gnu", "gpl", "cc0"]

#: A licence that the text says it is not under.
DENIED = r"(?i)\b(?:not|never|no longer|nicht|pas|neither)\s+(?:[\p{L}]+\s+){0,3}?(?:licensed|licenced|released|available|distributed|published|covered|under)\b"

#: The last two capitalised words before "License", which name it.
_NAMED = r"((?:\p{Lu}[\p{L}\p{N}-]*\s+){1,2})Licen[cs]e\b"

#: Words that most texts have, so that they are the last to be looked for.
COMMON = set("a all and any are as at available be by for free in is it may no not of on or part released that the this to under use was with work you your".split())
#: Parts of licence names that also occur as words, looked for after the numbers.
SYLLABLES = {"nc", "nd", "sa"}


def _known_words() -> list[list[str]]:
    """The different words of each statement of a known licence."""
    return [list(dict.fromkeys(re.findall(r"[^\W_]+", text.lower()))) for family, texts in STATEMENTS.items() if family != UNKNOWN for text in texts]


def _markers(overlap: float) -> list[str]:
    """Words of which a passage has one at least if it has the share ``overlap`` of any known statement's words.

    A passage may lack so many of a statement's words and no more; among one
    more than that, it has one.
    """
    found = set()
    for words in _known_words():
        rarest = sorted(words, key=lambda w: (w in COMMON, w in SYLLABLES, w.isdigit(), -len(w)))
        found.update(rarest[: len(words) - ceil(overlap * len(words) - 1e-9) + 1])
    return sorted(found)


def _grams(passages: DataFrame) -> DataFrame:
    """Add ``words`` and ``grams``, the runs of one to three words, to passages."""
    passages = passages.withColumn("words", F.expr(r"regexp_extract_all(lower(passage), '[\\p{L}\\p{N}]+', 0)"))
    run = "transform(filter(sequence(1, size(words)), i -> i + {0} <= size(words)), i -> array_join(slice(words, i, {0} + 1), ' '))"
    return passages.withColumn("grams", F.expr(f"if(size(words) = 0, words, concat(words, {run.format(1)}, {run.format(2)}))"))


def _statements(spark: SparkSession) -> DataFrame:
    rows = [(family, float(number), turn, text) for number, family in enumerate(STATEMENTS) for turn, text in enumerate(STATEMENTS[family])]
    return _grams(spark.createDataFrame(rows, "family string, label double, turn int, passage string")).coalesce(1)


def train_license_model(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier, and the probability from which it is believed.

    The bound lies between what a model that never saw every other statement
    gives its right answers and what it gives statements of no known licence.
    """
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True), LogisticRegression(regParam=0.01, maxIter=30)]
    known = _statements(spark)
    half = Pipeline(stages=stages).fit(known.where("turn % 2 = 0"))
    unseen = half.transform(known.where("turn % 2 = 1")).select("label", "prediction", "family", F.array_max(vector_to_array("probability")).alias("p")).collect()
    right = sorted(r["p"] for r in unseen if r["family"] != UNKNOWN and r["prediction"] == r["label"])
    wrong = [r["p"] for r in unseen if r["prediction"] != r["label"]]
    least = min(max(wrong, default=0.0), right[len(right) // 4]) if right else 0.5
    return Pipeline(stages=stages).fit(known), least


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", overlap: float = 0.6) -> DataFrame:
    """Every paragraph of a document that mentions a licence, with each licence family that it states.

    Blank lines separate paragraphs; a statement may run over line breaks.
    Returns ``id_col``, ``position`` (which paragraph of the document),
    ``passage`` (the sentence or line that states the licence), ``family``,
    ``probability`` and ``overlap``, the share of the words of the family's
    nearest statement that the passage has. A passage states a licence when the
    model is sure enough, the overlap is ``overlap`` at least, no deciding word
    or name of a licence in it is foreign to the family, and it isn't a denial. The family is
    ``unknown`` when a paragraph mentions licensing and states no known
    licence. Null and empty texts, and paragraphs that mention no licence, have
    no row.
    """
    spark = docs.sparkSession
    model, least = train_license_model(spark)
    marked = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_markers(overlap))})(?![\p{{L}}\p{{N}}])"

    def cued(text: Column) -> Column:
        lower = F.lower(text)
        found = F.lit(False)
        for cue in CUES:
            found = found | lower.contains(cue)
        return found

    def hopeful(text: Column) -> Column:
        return cued(text) | F.lower(text).rlike(marked)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(hopeful(F.col("text")))
    paragraphs = texts.select("id", F.posexplode(F.split("text", r"\n\s*\n")).alias("position", "paragraph"))
    sentences = paragraphs.select("id", "position", F.posexplode(F.split("paragraph", r"(?<=[.;!?])\s+(?!\d)")).alias("sentence", "text")).where(hopeful(F.col("text")))
    # A sentence as a whole comes first, then its lines, which may be statements without a full stop.
    parts = F.array_distinct(F.concat(F.array(F.regexp_replace("text", r"\s*\n\s*", " ")), F.split("text", r"\s*\n\s*")))
    passages = _grams(sentences.select("id", "position", "sentence", F.posexplode(parts).alias("line", "passage")).where(hopeful(F.col("passage"))))
    known_words = F.array(*[F.array(*map(F.lit, words)) for words in _known_words()])
    near = F.exists(known_words, lambda s: F.size(F.array_intersect(s, F.col("words"))) / F.size(s) >= overlap)
    families = F.array(*[F.lit(f) for f in STATEMENTS])
    found = model.transform(passages.where(cued(F.col("passage")) | near)).select(
        "id", "position", "sentence", "line", "passage", "words", families[F.col("prediction").cast("int")].alias("guess"), F.array_max(vector_to_array("probability")).alias("probability")
    )
    known = _statements(spark).where(F.col("family") != UNKNOWN).groupBy("family").agg(F.collect_list("words").alias("statements"))
    found = found.join(F.broadcast(known), F.col("guess") == F.col("family"), "left").drop("family")
    shared = F.expr("array_max(transform(statements, s -> size(array_intersect(s, words)) / size(array_distinct(s))))")
    found = found.withColumn("overlap", F.coalesce(shared, F.lit(0.0)))
    names = F.flatten(F.transform(F.regexp_extract_all("passage", F.lit(_NAMED), F.lit(1)), lambda n: F.split(F.lower(F.trim(n)), r"[^\p{L}\p{N}]+")))
    own = F.array_union(F.flatten(F.coalesce("statements", F.array(F.array().cast("array<string>")))), F.array(*map(F.lit, sorted(COMMON))))
    extra = F.array_except(F.array_union(names, F.array_intersect("words", F.array(*map(F.lit, DECIDING)))), own)
    sure = (F.col("probability") >= least) & (F.col("overlap") >= overlap) & (F.size(extra) == 0) & ~F.col("passage").rlike(DENIED)
    found = found.withColumn("family", F.when(sure, F.col("guess")).otherwise(UNKNOWN)).where((F.col("family") != UNKNOWN) | cued(F.col("passage")))
    # A line may end before the word that tells cc-by-sa from cc-by, or lgpl from gpl; the whole sentence then decides.
    whole = F.max(F.when(F.col("line") == 0, F.col("family"))).over(Window.partitionBy("id", "position", "sentence"))
    any_known = F.max(F.col("family") != UNKNOWN).over(Window.partitionBy("id", "position"))
    found = found.withColumn("whole", F.coalesce(whole, F.lit(UNKNOWN))).withColumn("any_known", any_known)
    found = found.where((F.col("whole") == F.col("family")) | ~F.col("whole").contains(F.col("family"))).where((F.col("family") != UNKNOWN) | ~F.col("any_known"))
    best = F.max_by(F.struct("passage", "probability", "overlap"), F.struct("overlap", "probability", -F.col("sentence"), -F.col("line")))
    return found.groupBy("id", "position", "family").agg(best.alias("best")).select(F.col("id").alias(id_col), "position", "best.passage", "family", "best.probability", "best.overlap")
