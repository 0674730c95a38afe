"""Licence families on paragraphs that the model has not seen."""

from collections import Counter

from orderlake.llm.licenses import STATEMENTS, UNKNOWN, license_statements

PARAGRAPHS = {
    "apache-2.0": ["This software is licensed under the Apache License, Version 2.0.", "The code is released under the Apache 2.0 license"],
    "mit": ["The package is released under the MIT License.", "This library is licensed under the terms of the MIT license."],
    "gpl": ["The tool is licensed under the GNU General Public License, version 2.", "The source is released under GPL v3."],
    "lgpl": ["It is licensed under the GNU Lesser General Public License, version 3.", "The parser is released under LGPL v3."],
    "agpl": ["The server is licensed under the GNU Affero General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3."],
    "bsd": ["The driver is released under the BSD License.", "Use of this file is governed by a BSD-style license"],
    "mpl-2.0": ["The files are licensed under the Mozilla Public License, version 2.0.", "The plugin is released under MPL 2.0."],
    "epl-2.0": ["The editor is licensed under the Eclipse Public License, version 2.0.", "The editor is released under EPL 2.0."],
    "cc-by": ["This article is licensed under CC BY 4.0.", "This photo is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["This article is licensed under CC BY-SA 4.0.", "This map is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nd": ["This article is licensed under CC BY-ND 4.0.", "This song is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc": ["This article is licensed under CC BY-NC 4.0.", "This film is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-sa": ["This article is licensed under CC BY-NC-SA 4.0.", "This book is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["This article is licensed under CC BY-NC-ND 4.0.", "This talk is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "public-domain": ["The data has been dedicated to the public domain under CC0 1.0.", "The font is released under CC0 1.0."],
    "all-rights-reserved": ["Copyright 2023 by the publisher. All rights reserved.", "No part of this book may be reproduced without the prior written permission of the publisher."],
    UNKNOWN: [
        "The program is not released under the MIT License.",
        "This file is no longer licensed under CC BY 4.0.",
        "The font is licensed under the SIL Open Font License.",
        "Released under the Microsoft Public License.",
        "The brewery got its license in May.",
        "Licensed under the Common Development and Distribution License, version 1.0.",
    ],
}


def test_every_family_on_unseen_paragraphs(spark):
    assert set(PARAGRAPHS) == set(STATEMENTS)
    texts = [(family, text) for family, both in PARAGRAPHS.items() for text in both]
    assert not {t for _, t in texts} & {t for some in STATEMENTS.values() for t in some}
    rows = [(i, f"Some words before.\n\n{text}\n\nAnd after.") for i, (_, text) in enumerate(texts)]
    found = {(r.doc_id, r.family) for r in license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wrong = [(texts[i], family) for i, family in sorted(found) if family not in (texts[i][0], UNKNOWN)]
    assert not wrong
    missed = Counter(family for i, (family, _) in enumerate(texts) if (i, family) not in found)
    assert not missed, missed
