"""License notices in text, matched against templates with optional and replaceable regions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linework.llm.hashing import lower_ascii, plain_words, text_buffer
from linework.llm.text import WORD

#: Words and the label that their standing together gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "[[1]] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "[[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution "
)
_BSD_NAMES = (
    "[[3]] neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission "
)
_BSD_DISCLAIMER = (
    "this software is provided by {{12}} as is and any express or implied warranties including but not limited to the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed in no event shall {{12}} be liable for any direct indirect incidental special "
    "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business "
    "interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
    "arising in any way out of the use of this software even if advised of the possibility of such damage"
)
_GPL = (
    "is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
    "foundation either version {} of the license or at your option any later version"
)

#: Label and template. [[...]] may be left out; {{n}} stands for up to n words of any kind.
TEMPLATES = {
    "mit-notice": "[[this {{3}} is]] released under the mit license",
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-3.0": "licensed under the gnu general public license [[as published by the free software foundation]] [[either]] version 3",
    "cc-by-nc-4.0": "licensed under [[a]] [[the]] cc by nc 4 0 [[international]] [[license]]",
    "gpl-2.0-or-later": _GPL.format(2),
    "gpl-3.0-or-later": _GPL.format(3),
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file "
    "you can obtain one at [[http]] [[https]] [[www]] mozilla org mpl 2 0",
    "bsd-2-clause": _BSD + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD + _BSD_NAMES + _BSD_DISCLAIMER,
    "isc": "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted provided that "
    "the above copyright notice and this permission notice appear in all copies the software is provided as is and {{12}} disclaims all warranties "
    "with regard to this software including all implied warranties of merchantability and fitness in no event shall {{12}} be liable for any special "
    "direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
    "negligence or other tortious action arising out of or in connection with the use or performance of this software",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute "
    "sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
    "the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of the software "
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
    "fitness for a particular purpose and noninfringement in no event shall {{20}} be liable for any claim damages or other liability "
    "whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
}


class Automaton:
    """A template as states between words. Each state has wordings that lead on, steps without a word, and a loop for any word."""

    def __init__(self, template: str):
        self.next: list[list[tuple[str | None, int]]] = [[]]
        self.free: list[list[int]] = [[]]
        self.required: set[str] = set()
        open_at = None
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|\w+", template):
            here = len(self.next) - 1
            if part == "[[":
                open_at = here
            elif part == "]]":
                self.free[open_at].append(here)
                open_at = None
            elif part.startswith("{{"):
                count = int(part[2:-2])
                for _ in range(count):
                    self._state(None)
                for k in range(here, here + count):
                    self.free[k].append(here + count)
            else:
                self._state(part)
                if open_at is None:
                    self.required.add(part)
        self.final = len(self.next) - 1
        self.start = self._closed({0})

    def _state(self, word: str | None) -> None:
        self.next[-1].append((word, len(self.next)))
        self.next.append([])
        self.free.append([])

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for k in self.free[todo.pop()]:
                if k not in states:
                    states.add(k)
                    todo.append(k)
        return frozenset(states)

    def accepts(self, words: list[str]) -> bool:
        """Whether the words hold the template's mandatory wording, in full and in order."""
        states: frozenset[int] = self.start
        known: dict[tuple[frozenset[int], str], frozenset[int]] = {}
        for word in words:
            key = (states, word)
            if key not in known:
                moved = {to for s in states for own, to in self.next[s] if own is None or own == word}
                known[key] = self._closed(moved | set(self.start))
            states = known[key]
            if self.final in states:
                return True
        return False


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Licenses that each whole text names or quotes.

    Returns doc_id, n_words, n_base (places of the known phrases), first_word
    and last_word (their smallest and largest start), base_labels and labels
    (sorted arrays; labels also has those of matching templates), and score: 1
    if a template matches, 0.5 if only a phrase does, else 0. Words are
    lower-cased in A-Z. A null text has none; other columns are ignored.
    """
    automata = {label: Automaton(t) for label, t in (templates or TEMPLATES).items()}
    word, phrases = re.compile(WORD), {tuple(p.split()): label for p, label in PHRASES.items()}

    def places(words: list[str]) -> list[tuple[int, str]]:
        out = []
        for k, w in enumerate(words):
            if w == "license":
                out += [(k - len(p) + 1, label) for p, label in phrases.items() if k >= len(p) - 1 and tuple(words[k - len(p) + 1 : k + 1]) == p]
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = {label: max(sorted(a.required), key=len, default="").encode() for label, a in automata.items()}
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                data, offsets = text_buffer(part.column("text"))
                data = lower_ascii(data)
                counts, whole, rows = np.diff(plain_words(data, offsets)[2]), data.tobytes(), []
                for n, a, b in zip(counts.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    likely = [label for label, w in needed.items() if whole.find(w, a, b) >= 0]
                    if not likely and whole.find(b"license", a, b) < 0:
                        rows.append((n, 0, None, None, [], [], 0.0))
                        continue
                    words = word.findall(whole[a:b].decode())
                    found = places(words)
                    base = {label for _, label in found}
                    matched = {label for label in likely if automata[label].accepts(words)}
                    starts = [k for k, _ in found]
                    rows.append((n, len(found), min(starts, default=None), max(starts, default=None), sorted(base), sorted(base | matched), 1.0 if matched else 0.5 if base else 0.0))
                kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels array<string>, labels array<string>, score double",
    )
