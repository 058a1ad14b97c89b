"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in the usual way.  They miss values that run into
each other (a phone number followed by a card number reads as one number that is
too long) or lack their mark (a phone number without ``+``).  A semi-Markov
conditional random field reads the rest of each stretch of numbers and
addresses: it scores whole candidate spans by features of the span as a whole,
and dynamic programming over spans of at most ``SPAN_TOKENS`` tokens chooses
boundaries and kinds together.  Its spans come on top of those of the patterns
and never overlap them.

The field is trained from generated values in many notations, among dates,
prices, versions and other numbers that are not personal.

A null text is an empty one and holds nothing.  Offsets count characters, the
end is exclusive.  Every row is judged by its own text, repeated rows alike;
extra columns are never read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.frames import free_name, read_table, text_udf

KINDS = ("email", "ip", "card", "phone")
SPAN_TOKENS = 16
TRAINING_STRETCHES = 300
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_MARK = re.compile(r"[0-9@]")
_STRETCH = re.compile(r"\S+(?:[ ,;/|]{1,2}(?=[(+]*[0-9])\S+)*")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBERS = re.compile(r"[0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)


def is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual notations, sorted."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    found += [(*m.span()[:1], 1, m.end()) for m in _IP.finditer(text) if is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 12 and is_card(_NOT_DIGITS.sub("", m[0]))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def stretches(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Runs of chunks with digits or @, without the spans already taken."""
    position, taken = 0, iter([*taken, (len(text) + 1, 0, len(text) + 1)])
    start, _, end = next(taken)
    while mark := _MARK.search(text, position):
        first = mark.start()
        while end <= first:
            start, _, end = next(taken)
        if start <= first:
            position = end
            continue
        while first > position and not text[first - 1].isspace():
            first -= 1
        last = min(_STRETCH.match(text, mark.start()).end(), start)
        yield first, last
        position = last


def _possible(span: str, digits: str) -> list[int]:
    """Kinds (places in KINDS) that a candidate span can have at all."""
    if "@" in span:
        local, _, domain = span.partition("@")
        return [0] if local and "." in domain and _DOMAIN.fullmatch(domain) and not re.search(r"\s", local) else []
    if _LETTERS.search(span):
        return []
    kinds = [1] if is_ip(span) else []
    if 7 <= len(digits) <= 19 and not re.search(r"[^0-9 ().+-]", span):
        kinds += [2] * (is_card(digits) and "(" not in span) + [3] * (len(digits) <= 15 and span.count("(") == span.count(")"))
    return kinds


@dataclass
class Lattice:
    """Candidate spans of a stretch: token bounds, possible kinds and features of each."""

    offsets: list[int]
    spans: list[tuple[int, int, list[int], list[str]]] = field(default_factory=list)

    @classmethod
    def of(cls, text: str, start: int, end: int) -> Lattice:
        tokens = _TOKEN.findall(text[start:end])
        lattice = cls([start])
        for token in tokens:
            lattice.offsets.append(lattice.offsets[-1] + len(token))
        sizes = [len(t) * ("0" <= t[0] <= "9") for t in tokens]
        for i, first in enumerate(tokens):
            if not (first[0].isalnum() or first in "+("):
                continue
            digits, groups, mail = 0, 0, False
            for j in range(i, min(len(tokens), i + SPAN_TOKENS)):
                digits, groups, mail = digits + sizes[j], groups + (sizes[j] > 0), mail or tokens[j] == "@"
                if digits > 19 and not mail:
                    break
                # Numbers are written in groups of about two digits at least; IP addresses have four groups.
                if (mail or groups == 4 or digits >= 7 and 2 * groups <= digits + 1) and tokens[j][0].isalnum():
                    a, b = lattice.offsets[i], lattice.offsets[j + 1]
                    span = text[a:b]
                    number = _NOT_DIGITS.sub("", span)
                    if kinds := _possible(span, number):
                        lattice.spans.append((i, j + 1, kinds, _features(text, a, b, span, number)))
        return lattice


def _features(text: str, start: int, end: int, span: str, digits: str) -> list[str]:
    shape = _LETTERS.sub("a", _NUMBERS.sub(lambda m: str(min(9, len(m[0]))), span))
    around = [_neighbour(text[k] if 0 <= k < len(text) else " ") for k in (start - 1, end)]
    return ["any", f"digits {len(digits)}", f"shape {shape[:32]}", f"marks {''.join(sorted(set(_NOT_DIGITS.findall(span))))[:8]}",
            f"before {around[0]}", f"after {around[1]}", f"begins {span[0] if not span[0].isalnum() else ''}",
            f"groups {len(_NUMBERS.findall(span))}", f"check digit {is_card(digits)}"]


def _neighbour(char: str) -> str:
    return "space" if char.isspace() else "letter" if char.isalpha() else "digit" if char.isdigit() else char


class SpanField:
    """Weights of span features by kind, and of each kind following another; label 0 is text outside spans."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.follows = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, lattice: Lattice) -> list[tuple[int, int, np.ndarray, list[str]]]:
        """Every segment (from, to, score by label, features), single outside tokens included, by their end."""
        segments = []
        outside = np.array([0.0] + [-np.inf] * len(KINDS))
        for i in range(len(lattice.offsets) - 1):
            segments.append((i, i + 1, outside, []))
        for i, j, kinds, features in lattice.spans:
            score = np.full(len(KINDS) + 1, -np.inf)
            total = sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(KINDS)))
            score[[k + 1 for k in kinds]] = total[kinds]
            segments.append((i, j, score, features))
        return sorted(segments, key=lambda s: s[1])

    def best_spans(self, text: str, start: int, end: int) -> list[Span]:
        """The most probable spans of a stretch."""
        lattice = Lattice.of(text, start, end)
        if not lattice.spans:
            return []
        n = len(lattice.offsets)
        best, came = np.full((n, len(KINDS) + 1), -np.inf), {}
        best[0, 0] = 0.0
        for i, j, score, _ in self.scores(lattice):
            paths = best[i][:, None] + self.follows
            previous = paths.argmax(axis=0)
            total = paths.max(axis=0) + score
            for k in np.flatnonzero(total > best[j]):
                best[j, k], came[j, k] = total[k], (i, previous[k])
        spans, j, k = [], n - 1, int(best[-1].argmax())
        while j:
            i, previous = came[j, k]
            if k:
                spans.append((lattice.offsets[i], int(k) - 1, lattice.offsets[j]))
            j, k = i, previous
        return spans[::-1]

    def learn(self, lattice: Lattice, truth: list[Span], rate: float) -> None:
        """One gradient step towards the true spans' probability."""
        segments, n = self.scores(lattice), len(lattice.offsets)
        ahead, back = np.full((n, len(KINDS) + 1), -np.inf), np.full((n, len(KINDS) + 1), -np.inf)
        ahead[0, 0], back[-1] = 0.0, 0.0
        for i, j, score, _ in segments:
            ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.follows, axis=0) + score)
        begins = np.full_like(back, -np.inf)
        for i, j, score, _ in sorted(segments, key=lambda s: -s[0]):
            begins[i] = np.logaddexp(begins[i], score + back[j])
            back[i] = np.logaddexp.reduce(self.follows + begins[i][None, :], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        true = {(a, b): k + 1 for a, k, b in truth}
        change = -np.exp(ahead[:-1, :, None] + self.follows + begins[:-1, None, :] - total).sum(axis=0)
        at, label = 0, 0
        for a, k, b in [*truth, (lattice.offsets[-1], -1, None)]:
            while lattice.offsets[at] < a:
                change[label, 0] += 1
                at, label = at + 1, 0
            if b:
                change[label, k + 1] += 1
                at, label = lattice.offsets.index(b), k + 1
        for i, j, score, features in segments:
            if features:
                step = -np.exp(np.logaddexp.reduce(ahead[i][:, None] + self.follows, axis=0) + score + back[j] - total)[1:]
                if k := true.get((lattice.offsets[i], lattice.offsets[j])):
                    step[k - 1] += 1
                for f in features:
                    self.weights[f] = self.weights.get(f, np.zeros(len(KINDS))) * (1 - 1e-3 * rate) + rate * step
        self.follows += rate * change


def _with_check_digit(digits: str) -> str:
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def generated_stretch(random: Random) -> tuple[str, list[Span]]:
    """A made-up run of values, and which of them are personal."""
    n = lambda size: "".join(random.choice("0123456789") for _ in range(size))
    word = lambda: "".join(random.choice("abcdefghijklmnoprstuvw") for _ in range(random.randint(2, 9)))
    card = _with_check_digit(random.choice("3456") + n(14))
    gap = random.choice(" -")
    writers = [
        (0, lambda: f"{word()}{random.choice(['', '.', '_', '.' + n(2)])}@{word()}{random.choice(['', n(1)])}.{random.choice(['com', 'org', 'example.com'])}"),
        (1, lambda: ".".join(str(random.randint(0, 255)) for _ in range(4))),
        (2, lambda: random.choice([card, gap.join(card[i : i + 4] for i in range(0, 16, 4))])),
        (3, lambda: random.choice(["+1 ", "+1-", ""]) + random.choice([f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}"])),
        (3, lambda: f"+{random.randint(20, 99)} {n(random.randint(2, 4))} {n(random.randint(5, 8))}"),
        (3, lambda: f"+{random.randint(20, 99)} {n(1)} {n(2)} {n(2)} {n(2)} {n(2)}"),
        (None, lambda: f"{random.randint(1900, 2030)}-{random.randint(10, 12)}-{random.randint(10, 31)}"),
        (None, lambda: f"{random.randint(10, 31)}.{random.randint(10, 12)}.{random.randint(1900, 2030)}"),
        (None, lambda: f"{random.randint(1900, 2030)}-{random.randint(1900, 2030)}"),
        (None, lambda: f"{random.randint(1, 999)},{n(3)}.{n(2)}"),
        (None, lambda: n(random.randint(1, 11))),
        (None, lambda: str(int(_with_check_digit(n(15))) + 1).zfill(16)),
        (None, lambda: f"{n(2)}:{n(2)}:{n(2)}"),
        (None, lambda: f"{word()}{n(6)}{word()}{n(5)}"),
        (None, lambda: " ".join(n(random.randint(1, 4)) for _ in range(random.randint(2, 6)))),
    ]
    text, spans = "", []
    for _ in range(random.randint(1, 3)):
        kind, write = random.choice(writers)
        text += random.choice([" ", ", "]) if text else ""
        value = write()
        if kind is not None:
            spans.append((len(text), kind, len(text) + len(value)))
        text += value
    return text, spans


def trained_field(seed: int = 1, rounds: int = 8) -> SpanField:
    """A field trained on generated stretches."""
    random, model = Random(seed), SpanField()
    examples = [generated_stretch(random) for _ in range(TRAINING_STRETCHES)]
    lattices = [(Lattice.of(text, 0, len(text)), truth) for text, truth in examples]
    for k in range(rounds):
        for lattice, truth in lattices:
            model.learn(lattice, truth, 0.3 / (1 + k))
    return model


def personal_spans(text: str, model: SpanField) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and those that the field adds."""
    usual = pattern_spans(text)
    return usual, [span for start, end in stretches(text, usual) for span in model.best_spans(text, start, end)]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in sorted(spans))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` plus a struct: the number of pattern spans of each kind, their digest, and all spans."""
    model = trained_field()

    def find(text: str) -> tuple:
        usual, more = personal_spans(text, model)
        counts = [sum(kind == k for _, kind, _ in usual) for k in range(len(KINDS))]
        return *counts, hashlib.sha256(written(usual).encode()).hexdigest(), written(usual + more)

    fields = ",".join(f"n_{kind}:bigint" for kind in KINDS)
    return docs.withColumn(free_name(docs, "personal"), text_udf(find, f"struct<{fields},base_sha256:string,spans:string>")("text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_personal_data(docs).select("doc_id", "personal.*")
