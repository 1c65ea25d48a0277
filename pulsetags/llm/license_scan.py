"""License notices in texts, by Dice coefficient over word bigrams.

Texts and templates are normalised alike: lower case, letters and digits only.
Windows of words slide over each text, wherever its lines end.  The Dice
coefficient 2 * common / (a + b) bounds the sizes that can match a template.
The best window begins and ends with a bigram of the template, so only these
places are tried, and only where enough of them lie within one window.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsetags.llm.tokens import chunks, span_hashes, text_bytes, word_bounds
from pulsetags.sources.tables import table_path

LEAST_DICE = 0.8

# Short notices by which texts state their license.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC0": ["Released under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright and "
            "related or neighboring rights to this work."],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"],
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["Licensed under the Eclipse Public License, Version 2.0.", "This program and the accompanying materials are "
                "made available under the terms of the Eclipse Public License 2.0"],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any "
            "purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "All rights reserved": ["All rights reserved."],
}

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if b != 10 and not chr(b).isalnum()]] = 32
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _bigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bigram hashes with the line of each word, the words before each text, and the lines before each text."""
    data, bounds = text_bytes(column)
    plain = _PLAIN[data]
    starts, ends, first = word_bounds(plain, bounds)
    words = span_hashes(plain, starts, ends)
    breaks = np.flatnonzero(plain == 10)
    line = np.searchsorted(breaks, starts)
    pairs = words[:-1] * _PAIR ^ words[1:] if len(words) else words
    return pairs, line, first, np.searchsorted(breaks, bounds[:-1])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """doc_id, license, dice, line: the best match of each license in each document that reaches ``least``.

    ``docs`` needs doc_id and text.  line is the line, from 0, on which the
    match begins.  A stretch counts for the license that it matches best; ties
    go to the earlier place.  Null and empty texts match nothing; repeated
    rows are reported again.
    """
    named = [(name, text) for name, texts in (templates or TEMPLATES).items() for text in texts]
    pairs, _, first, _ = _bigrams(pa.array([text.replace("\n", " ") for _, text in named], pa.string()))
    grams = [pairs[a:b - 1] for a, b in zip(first, first[1:])]
    vocabulary = np.unique(np.concatenate(grams))
    known = [(name, np.bincount(np.searchsorted(vocabulary, own), minlength=len(vocabulary)), len(own))
             for (name, _), own in zip(named, grams) if len(own)]
    low, high = least / (2 - least), (2 - least) / least

    def windows(place, owner, term):
        """(text, dice, first bigram, last bigram, license): the best window from each place that has one."""
        for name, wanted, n in known:
            mine = np.flatnonzero(wanted[term])
            at, text, gram = place[mine], owner[mine], term[mine]
            more, longest = max(ceil(low * n - 1e-9), 1) - 1, int(high * n + 1e-9)
            count = max(len(at) - more, 0)
            full = (at[more:] - at[:count] < longest) & (text[more:] == text[:count])
            for i in np.flatnonzero(full).tolist():
                end = np.searchsorted(at, at[i] + longest)
                seen, common, best = Counter(), 0, (0.0, 0)
                for t, last, g in zip(text[i:end].tolist(), at[i:end].tolist(), gram[i:end].tolist()):
                    if t != text[i]:
                        break
                    seen[g] += 1
                    common += seen[g] <= wanted[g]
                    best = max(best, (2 * common / (last - int(at[i]) + 1 + n), -last))
                if best[0] >= least:
                    yield int(text[i]), best[0], int(at[i]), -best[1], name

    def matches(pairs, first):
        """(text, license, dice, first word), the best of each license in each text."""
        term = np.minimum(np.searchsorted(vocabulary, pairs), len(vocabulary) - 1)
        place = np.flatnonzero(vocabulary[term] == pairs)
        owner = np.searchsorted(first, place, "right") - 1
        inside = place + 1 < first[owner + 1]
        place, owner = place[inside], owner[inside]
        taken: dict[int, float] = {}
        best: dict[tuple[int, str], tuple[float, int]] = {}
        for text, dice, a, b, name in sorted(windows(place, owner, term[place]), key=lambda w: (-w[1], w[2])):
            if all(taken.get(k, dice) <= dice for k in range(a, b + 1)):
                taken |= {k: dice for k in range(a, b + 1)}
                best.setdefault((text, name), (dice, a))
        return [(text, name, dice, a) for (text, name), (dice, a) in sorted(best.items())]

    def scan(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                pairs, line, first, offset = _bigrams(part.column("text"))
                rows = [(text, name, dice, int(line[a] - offset[text])) for text, name, dice, a in matches(pairs, first)]
                owner, name, dice, at = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(name, pa.string()),
                     pa.array(dice, pa.float64()), pa.array(at, pa.int64())], ["doc_id", "license", "dice", "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, license string, dice double, line long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents")))
