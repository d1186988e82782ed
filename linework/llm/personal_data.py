"""Personal data in text: exact patterns, and a conditional random field for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
TAGS = ("none", *KINDS, "secret")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a run of digits matches from its start or not at all, so later starts in it are not tried
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = "\"'.,;:()[]<>"

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        x = int(d) << (k & 1)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Emails, IPv4 addresses, card numbers and phone numbers, leftmost and not overlapping within a kind."""
    found, after = [], 0
    while (at := text.find("@", after)) >= 0:
        start = at
        while start > after and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            found.append(("email", *match.span()))
        after = match.end() if match else at + 1
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def word_shape(word: str) -> str:
    """The word's form: A, a and 9 for runs of capitals, small letters and digits; other characters stay."""
    return re.sub(r"([Aa9])\1+", r"\1", "".join("9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:200]))


def word_features(words: list[str]) -> list[list[str]]:
    """Features of each word in a row of words: shapes of it and its neighbours, length, letters and digits."""
    shapes = ["^", *map(word_shape, words), "$"]
    out = []
    for k, word in enumerate(words):
        digits = sum("0" <= c <= "9" for c in word)
        out.append([
            "shape " + shapes[k + 1][:12], "before " + shapes[k][:12], "after " + shapes[k + 2][:12],
            f"length {min(len(word) // 4, 8)}", f"digits {min(digits, 17)}", f"dots {min(word.count('.'), 4)}",
            f"changes {min(len(shapes[k + 1]) // 3, 5)}", "mark " + ("@" if "@" in word else "=" if "=" in word else "+" if word[0] == "+" else "-"),
        ])
    return out


def labelled_rows(seed: int = 0, copies: int = 60) -> list[tuple[list[str], list[str]]]:
    """A small labelled table: rows of neighbouring words with digits or @, and their tags.

    Made up from a few forms with random digits and letters; no value is real.
    """
    rng = np.random.Generator(np.random.PCG64(seed))

    def fill(form: str) -> str:
        pools = {"9": "0123456789", "x": "abcdefghijklmnopqrstuvwxyz", "X": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "h": "0123456789abcdef"}
        return "".join(rng.choice(list(pools[c])) if c in pools else c for c in form)

    forms = [
        ("xxxx.99@xxxx9.xxxxxxx.xxx", "email"), ("xxxxx@xxxx", "email"), ("99.199.9.99", "ip"), ("199.99.99.199", "ip"),
        ("9999999999999999", "card"), ("9999 9999 9999 9999", "card card card card"),
        ("+9 (999) 999-9999", "phone phone phone"), ("+99 99 9999 9999", "phone phone phone phone"), ("(999) 999-9999", "phone phone"),
        ("XXXXXXXXXXXXXXXXXXXX", "secret"), ("XXXXXXXXXXXX9XXXXXXX", "secret"), ("xxxxxxxx=hhhhhhhhhhhhhhhh9h", "secret"),
        ('"hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh"', "secret"),
        ("9", "none"), ("9.9", "none"), ("9.9.", "none"), ("99.", "none"), ("9999", "none"), ("9999-99-99", "none"), ("99:99", "none"),
        ("999,999", "none"), ("xxxx9", "none"), ("9xx", "none"), ("x=9", "none"), ("9.9.9", "none"), ("[99]", "none"), ("99%", "none"), ("@xxxxx", "none"),
        ("$99.99", "none"), ("9 999", "none none"), ("9999 9999", "none none"), ("9, 9, 9", "none none none"),
    ]
    return [(fill(form).split(" "), tags.split(" ")) for _ in range(copies) for form, tags in forms]


class WordTagger:
    """Linear-chain conditional random field over word shapes."""

    def __init__(self, rows: list[tuple[list[str], list[str]]], steps: int = 150, penalty: float = 1e-3):
        names = sorted({f for words, _ in rows for fs in word_features(words) for f in fs})
        self.place = {f: k + 1 for k, f in enumerate(names)}
        tags = len(TAGS)
        self.emit, self.move = np.zeros((len(names) + 1, tags)), np.zeros((tags, tags))
        features, mask = self._padded([words for words, _ in rows])
        gold = np.zeros(mask.shape, int)
        for k, (_, own) in enumerate(rows):
            gold[k, : len(own)] = [TAGS.index(t) for t in own]
        state = [np.zeros_like(self.emit), np.zeros_like(self.move), np.zeros_like(self.emit), np.zeros_like(self.move)]
        for t in range(1, steps + 1):
            for k, (weights, gradient) in enumerate(zip((self.emit, self.move), self._gradient(features, mask, gold))):
                gradient = gradient / len(rows) + penalty * weights
                state[k] = 0.9 * state[k] + 0.1 * gradient
                state[k + 2] = 0.99 * state[k + 2] + 0.01 * gradient**2
                weights -= 0.1 * (state[k] / (1 - 0.9**t)) / (np.sqrt(state[k + 2] / (1 - 0.99**t)) + 1e-9)
            self.emit[0] = 0

    def _padded(self, rows: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, rows))
        features, mask = np.zeros((len(rows), longest, 8), int), np.zeros((len(rows), longest), bool)
        for k, words in enumerate(rows):
            features[k, : len(words)] = [[self.place.get(f, 0) for f in fs] for fs in word_features(words)]
            mask[k, : len(words)] = True
        return features, mask

    def _gradient(self, features: np.ndarray, mask: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus observed counts of features and tag pairs, by forward and backward sums."""
        score = self.emit[features].sum(2)
        n, longest, tags = score.shape
        sum_ = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] = np.where(mask[:, t, None], sum_(ahead[:, t - 1, :, None] + self.move, 1) + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(mask[:, t + 1, None], sum_(self.move + (score[:, t + 1] + back[:, t + 1])[:, None], 2), 0)
        total = sum_(ahead[:, -1], 1)
        lone = np.exp(np.where(mask[..., None], ahead + back - total[:, None, None], -np.inf))
        moved = np.zeros_like(self.move)
        for t in range(1, longest):
            on = mask[:, t]
            pair = ahead[on, t - 1, :, None] + self.move + (score[on, t] + back[on, t])[:, None] - total[on, None, None]
            moved += np.exp(pair).sum(0)
            np.add.at(moved, (gold[on, t - 1], gold[on, t]), -1)
        lone[mask] -= np.eye(tags)[gold[mask]]
        emitted = np.zeros_like(self.emit)
        np.add.at(emitted, features[mask], np.repeat(lone[mask][:, None], features.shape[2], 1))
        return emitted, moved

    def tag(self, rows: list[list[str]]) -> list[list[str]]:
        """Best tags of each row of words, by Viterbi steps over rows of similar length at once."""
        out: list[list[str]] = [[] for _ in rows]
        order = sorted(range(len(rows)), key=lambda k: len(rows[k]))
        for begin in range(0, len(order), 512):
            part = order[begin : begin + 512]
            features, mask = self._padded([rows[k] for k in part])
            best, came = self.emit[features[:, 0]].sum(1), []
            for t in range(1, mask.shape[1]):
                way = best[:, :, None] + self.move
                came.append(np.where(mask[:, t, None], way.argmax(1), np.arange(len(TAGS))))
                best = np.where(mask[:, t, None], way.max(1) + self.emit[features[:, t]].sum(1), best)
            path = [best.argmax(1)]
            for step in reversed(came):
                path.append(step[np.arange(len(part)), path[-1]])
            for k, row in zip(part, np.stack(path[::-1], 1)):
                out[k] = [TAGS[t] for t in row[: len(rows[k])]]
        return out


def _candidates(text: str) -> list[list[tuple[int, str]]]:
    """Runs of neighbouring words that hold a digit or @, with their starts; no other word can be personal data."""
    runs, last = [], -1
    for k, match in enumerate(_WORD.finditer(text)):
        if _HINT.search(match[0]):
            if last != k - 1 or not runs:
                runs.append([])
            runs[-1].append((match.start(), match[0]))
            last = k
    return runs


def tagged_spans(tagger: WordTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds: neighbouring words of one tag, without outer punctuation."""
    runs = [(k, run) for k, text in enumerate(texts) for run in _candidates(text)]
    out: list[list[Span]] = [[] for _ in texts]
    for (k, run), tags in zip(runs, tagger.tag([[w for _, w in run] for _, run in runs])):
        previous = "none"
        for (start, word), tag in zip(run, tags):
            if tag != "none":
                left = len(word) - len(word.lstrip(_EDGES)) if tag != "phone" else 0
                end = start + len(word.rstrip(_EDGES) or word)
                if tag == previous and tag in ("card", "phone"):
                    out[k][-1] = (tag, out[k][-1][1], end)
                elif start + left < end:
                    out[k].append((tag, start + left, end))
            previous = tag
    return out


def personal_data(docs: DataFrame, labelled: list[tuple[list[str], list[str]]] | None = None) -> DataFrame:
    """Personal data of every whole text: doc_id, exact and added, arrays of (kind, start, end).

    ``exact`` has the pattern matches. ``added`` has the spans of the trained
    tagger that touch none of them, keys and passwords among them. Positions
    count code points; the end is exclusive. A null text has none; other
    columns are ignored.
    """
    tagger = WordTagger(labelled or labelled_rows())
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [t if t and _HINT.search(t) else "" if not t or "+" not in t else t for t in part.column("text").to_pylist()]
                exact = [exact_spans(t) if t else [] for t in texts]
                added = [
                    [s for s in own if all(s[2] <= e[1] or s[1] >= e[2] for e in base)]
                    for own, base in zip(tagged_spans(tagger, texts), exact)
                ]
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in x], pa.list_(span)) for x in (exact, added)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "exact", "added"])

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, exact {kind}, added {kind}")
