"""License scans: Dice similarity of word bigrams against license templates.

Text and templates are reduced to lower-case words. Every line of a document, the
document as a whole, and every passage as long as a template, across line breaks, is
compared with the templates by the Dice coefficient of the sets of word bigrams. A
template is compared only where enough of its bigrams occur to reach the threshold.

The templates are the usual notices and headers below and the full texts in the folder
``license_texts``, each named by its SPDX identifier.
"""

from __future__ import annotations

from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.storage import map_texts
from ledgerloom.llm.text import ALPHANUMERIC, buffers, inside_row, line_starts, ngram_hashes, slices, word_spans

# Usual notices, headers and short licenses, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
            "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
            "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
            "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
            "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
            "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
            "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
            "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain the "
                     "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions "
                     "in binary form must reproduce the above copyright notice, this list of conditions and the "
                     "following disclaimer in the documentation and/or other materials provided with the distribution. "
                     "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
                     "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
                     "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
                     "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
                     "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
                     "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER "
                     "IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT "
                     "OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version. This program is distributed in the hope that it will be useful, "
                "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                "PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    ("GPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation; either version 3 of the License, "
                "or (at your option) any later version. This program is distributed in the hope that it will be useful, "
                "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                "PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    ("LGPL-2.1", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, "
                "or (at your option) any later version. This program is distributed in the hope that it will be useful, "
                "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                "PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."),
    ("LGPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, "
                "or (at your option) any later version. This program is distributed in the hope that it will be useful, "
                "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                "PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version. This program is distributed in the hope that it will be "
                 "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                 "PARTICULAR PURPOSE. See the GNU Affero General Public License for more details."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
                "https://www.boost.org/LICENSE_1_0.txt)"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
                "permit third-parties to whom the Software is furnished to do so, all subject to the following: The "
                "copyright notices in the Software and this entire statement, including the above license grant, this "
                "restriction and the following disclaimer, must be included in all copies of the Software, in whole or in "
                "part, and all derivative works of the Software, unless such copies or derivative works are solely in the "
                "form of machine-executable object code generated by a source language processor."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                  "binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize "
                  "copyright laws, the author or authors of this software dedicate any and all copyright interest in the "
                  "software to the public domain. We make this dedication for the benefit of the public at large and to the "
                  "detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in "
                  "perpetuity of all present and future rights to this software under copyright law."),
)
FIELDS = "license string, dice double, matches array<struct<license string, line int, dice double>>"


def all_templates() -> tuple[tuple[str, str], ...]:
    """The notices and the full license texts."""
    texts = sorted((f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return NOTICES + tuple((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in texts)


def _bigrams(texts: list[str]) -> list[np.ndarray]:
    """Bigrams of each text in order, repeats included."""
    data, offsets = buffers(pa.array(texts, pa.large_string()))
    _, _, words, rows = word_spans(data, offsets, ALPHANUMERIC)
    keys, inside = ngram_hashes(words, 2), inside_row(rows, 2)
    return [keys[a:b][inside[a:b]] for a, b in zip(rows[:-1], rows[1:])]


def passages(own: np.ndarray, templates: list[tuple[int, np.ndarray, int]], threshold: float) -> list[tuple[float, int, int, int]]:
    """Passages of a text that reach the threshold, the most similar first, none
    overlapping: Dice coefficient, first and last bigram, template. ``templates`` holds
    number, set of bigrams and length of each template to look for."""
    at = np.arange(len(own))
    order = np.argsort(own, kind="stable")
    previous = np.full(len(own), -1)
    same = own[order[1:]] == own[order[:-1]]
    previous[order[1:][same]] = order[:-1][same]
    found = []
    for number, known, length in templates:
        # A bigram is new to the passages that start after its previous occurrence.
        since = np.maximum(previous + 1, at - length + 1)

        def distinct(which):
            steps = np.bincount(since[which], minlength=len(own) + 1) - np.bincount(at[which] + 1, minlength=len(own) + 1)
            return np.cumsum(steps)[:-1]

        dice = 2 * distinct(np.isin(own, known)) / (distinct(at) + len(known))
        while dice.max() >= threshold:
            first = int(dice.argmax())
            found.append((float(dice[first]), first, min(first + length, len(own)) - 1, number))
            dice[max(first - length + 1, 0) : first + length] = 0
    kept = []
    for passage in sorted(found, key=lambda p: (-p[0], p[1], p[3])):
        if all(passage[2] < k[1] or passage[1] > k[2] for k in kept):
            kept.append(passage)
    return kept


def best_template(own: np.ndarray, templates: list[np.ndarray], threshold: float) -> tuple[int, float]:
    """Most similar template (ties: the first) and its Dice coefficient; -1 below the threshold."""
    best, score = -1, 0.0
    for i, other in enumerate(templates):
        # The coefficient can't exceed 2 * smaller / (smaller + larger).
        bound = 2 * min(len(own), len(other)) / max(len(own) + len(other), 1)
        if bound < threshold or bound <= score:
            continue
        dice = 2 * len(np.intersect1d(own, other, assume_unique=True)) / (len(own) + len(other))
        if dice >= threshold and dice > score:
            best, score = i, dice
    return best, score


def find_licenses(documents: DataFrame, templates: tuple[tuple[str, str], ...] | None = None, carry: list[str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """License texts in every document: ``document`` (a struct of the columns in
    ``carry``, the id alone by default) and the columns of ``FIELDS``.

    ``templates`` are pairs of name and text, those of ``all_templates`` by default.
    ``matches`` lists the lines (from 0) that reach the threshold, the document as a
    whole as line -1 if it does, and other passages by the line they start in; ``license`` and ``dice`` are those of the best match
    (ties: the first line). A text that is null, empty or of one word matches nothing
    and has a null license; repeated rows are answered alike. Templates of one word are
    never matched.
    """
    templates = all_templates() if templates is None else templates
    names = [name for name, _ in templates]
    shared = documents.sparkSession.sparkContext.broadcast(_bigrams([text for _, text in templates]))

    def run(batches):
        lengths, known = [len(t) for t in shared.value], [np.unique(t) for t in shared.value]
        every = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        members = [np.isin(every, t) for t in known]
        # Bigrams that a text must share with a template to reach the threshold.
        needed = [max(threshold * len(t) / (2 - threshold) - 1e-9, 1) for t in known]
        fewest = min((n for n, t in zip(needed, known) if len(t)), default=1)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = buffers(part.column("text"))
                starts, _, words, rows = word_spans(data, offsets, ALPHANUMERIC)
                keys = ngram_hashes(words, 2)
                hit = np.isin(keys, every)
                matches = [[] for _ in range(part.num_rows)]
                begins, owner, number = line_starts(data, offsets)
                lines = np.searchsorted(starts, np.append(begins, len(data)))
                for first, last, row, line in (
                    (rows[:-1], rows[1:], np.arange(part.num_rows), np.full(part.num_rows, -1)), (lines[:-1], lines[1:], owner, number)
                ):
                    count = np.maximum(last - first - 1, 0)
                    hits = np.append(0, np.cumsum(hit))
                    held = hits[np.minimum(first + count, len(hit))] - hits[np.minimum(first, len(hit))]
                    for i in np.flatnonzero(held >= fewest).tolist():
                        own = np.unique(keys[first[i] : first[i] + count[i]])
                        best, dice = best_template(own, known, threshold)
                        if best >= 0:
                            matches[row[i]].append({"license": names[best], "line": int(line[i]), "dice": dice})
                shared_at = np.flatnonzero(hit & inside_row(rows, 2))
                row = np.searchsorted(rows, shared_at, "right") - 1
                row, bigram = np.divmod(np.unique(row * len(every) + np.searchsorted(every, keys[shared_at])), max(len(every), 1))
                wanted: dict[int, list] = {}
                for k, member in enumerate(members):
                    for r in np.flatnonzero(np.bincount(row[member[bigram]], minlength=1) >= needed[k]).tolist():
                        wanted.setdefault(r, []).append((k, known[k], lengths[k]))
                for r, candidates in wanted.items():
                    seen = {(m["license"], m["line"]) for m in matches[r]}
                    for dice, first, _, k in passages(keys[rows[r] : rows[r + 1] - 1], candidates, threshold):
                        line = int(number[np.searchsorted(lines, rows[r] + first, "right") - 1])
                        if not seen & {(names[k], line), (names[k], -1)}:
                            matches[r].append({"license": names[k], "line": line, "dice": dice})
                top = [max(m, key=lambda x: x["dice"], default={"license": None, "dice": None}) for m in matches]
                kind = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("dice", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), pa.array([t["license"] for t in top], pa.string()),
                     pa.array([t["dice"] for t in top], pa.float64()), pa.array(matches, kind)],
                    ["document", "license", "dice", "matches"],
                )

    return map_texts(documents, run, FIELDS, carry or [id_col], text_col)
