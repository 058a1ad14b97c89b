"""Manifest, phrases, pieces and packing against brute-force versions and the libraries; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pytest

from tillroll.llm import decontamination, language, manifest, packing, phrases, pieces, simhash, toxicity
from tillroll.sources.workspace import new_run_dir

FIELDS = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, piece_ids int"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain_hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """doc_id, leaf, subroot, root, hash of the siblings, folded root and verdict, climbing one leaf at a time."""

    def leaf(*values) -> str:
        return plain_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def levels(hashes: list[str]) -> list[list[str]]:
        found = [hashes]
        while len(found[-1]) > 1:
            found.append([plain_hash(*found[-1][i : i + 8]) for i in range(0, len(found[-1]), 8)])
        return found

    def climb(tree: list[list[str]], place: int, now: str) -> tuple[list[str], str]:
        siblings = []
        for level in tree[:-1]:
            run, slot = level[place // 8 * 8 :][:8], place % 8
            siblings += run[:slot] + run[slot + 1 :]
            now, place = plain_hash(*run[:slot], now, *run[slot + 1 :]), place // 8
        return siblings, now

    by_lang = defaultdict(list)
    for doc_id, source, lang, n_chars, text in rows:
        hit = text is not None and doc_id is not None and crc32(str(doc_id).encode()) % 3 == 0
        by_lang[lang].append(((doc_id is not None, doc_id or 0), leaf(doc_id, source, lang, n_chars, text),
                              leaf(doc_id, source, lang, n_chars, text.translate(LOWER) if hit else text), doc_id))
    order = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [levels([m[1] for m in sorted(by_lang[x], key=lambda m: m[:3])]) for x in order]
    top, found = levels([t[-1][0] for t in trees]), []
    for k, lang in enumerate(order):
        for place, (_, own, now, doc_id) in enumerate(sorted(by_lang[lang], key=lambda m: m[:3])):
            below, now = climb(trees[k], place, now)
            above, now = climb(top, k, now)
            found.append((doc_id, own, trees[k][-1][0], top[-1][0], plain_hash(*below, *above), now, now == top[-1][0]))
    return found


@pytest.mark.parametrize("rows", [
    [], [(1, "a", None, 3, "Abc")],
    [(k, "web", ["en", "é", None][k % 3 if k < 60 else 0], k, "Some Text" * (k % 5)) for k in range(90)]
    + [(None, None, None, None, None)] * 3 + [(4, "web", f"l{k}", None, "ß Z") for k in range(9)]])
def test_manifest_equals_a_plain_climb(spark, rows):
    folder = new_run_dir(spark, "test")
    spark.createDataFrame([(*r, "clash", 0) for r in rows], FIELDS).write.parquet(f"{folder}/documents.parquet")
    got = manifest.document_manifest(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_manifest(rows), key=str)


def plain_collocations(rows: list[tuple], top: int, support: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        rated = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rated.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rated)[:top], 1)]
    return sorted(found)


def test_phrases_equal_all_counted_phrases(spark):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(40)] + ["É", "日本", "U.S", "a\x1fb"]
    text = lambda: " ".join(pick.choice(words[: pick.choice([3, 10, 44])]) + pick.choice(["", "", ",", "\t", "\n"]) for _ in range(80))
    rows = [(pick.choice(["en", "en", None, "de"]), text()) for _ in range(60)] + [("en", "New York City hall. " * 9)] * 4 + [("fr", None), ("fr", "")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS phrase", "3 AS score")
    for top, first_open in ((10, 2), (1000, 10**6)):  # several rounds of opening words, and a single one
        assert sorted(map(tuple, phrases.collocations(docs, top, 4, first_open).collect())) == plain_collocations(rows, top, 4)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_pieces_equal_the_library(spark):
    model = pieces.model_bytes()
    library = pieces.piece_model(model).library
    texts = [None, "", " ", "   ", "a▁▁b", "\n\n x  y \0 日本語 é 😀", "x" * 50_000, " a", "a ", "<s>▁ </s>", "é" * 3000 + " " * 300, "the same the same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS piece_ids", "2 AS decoded")
    for r in pieces.with_pieces(docs, model).collect():
        want = library.encode(r["text"] or "")
        assert (r["piece_ids_"], r["decoded_"]) == (want, library.decode(want))
    assert pieces.with_pieces(docs.limit(0), model).count() == 0


def plain_best_fit(counts: dict[int, int], capacity: int) -> int:
    rooms, n = [], 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            k = bisect_left(rooms, length)
            n += k == len(rooms)
            insort(rooms, (capacity if k == len(rooms) else rooms.pop(k)) - length)
    return n


def test_packing_never_needs_more_than_best_fit():
    pick = random.Random(1)
    cases = [{1: 100_000}, {k: 2_000 for k in range(1, 6)}, {k: 2_000 for k in range(6, 10)}, {1800: 20, 1600: 20, 1400: 80, 1000: 40}]
    cases += [{pick.randint(1, pick.choice([50, 900, 4096])): pick.randint(1, 40) for _ in range(pick.randint(1, 300))} for _ in range(20)]
    for counts in cases:
        used, plan = Counter(), packing.plan_fillings(dict(counts), 4096)
        for filling, times in plan:
            assert sum(length * n for length, n in filling) <= 4096
            used.update({length: n * times for length, n in filling})
        assert used == counts
        assert sum(times for _, times in plan) <= plain_best_fit(counts, 4096)


def test_short_items_are_found_as_whole_lines(spark):
    docs = spark.createDataFrame([(1, "First line\nWho wrote Hamlet?\nlast"), (2, "They ask who wrote Hamlet every day"), (3, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(5, "who wrote hamlet"), (6, ""), (7, None)], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(docs, items).collect()] == [(1, 5)]


def test_short_words_can_be_toxic(spark):
    around = lambda k: " ".join(random.Random(k).choices("river stone market window garden assess".split(), k=20))
    rows = [(k, around(k) + (" you zog" if k % 2 else " you zoggle"), k % 2) for k in range(40)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    assert lexicon.score("a zog.") > 0.5 > lexicon.score("a zoggle")


def test_number_signs_are_no_letters():
    assert language.features("½ ² 3") is None
    assert language.features("½ é") is not None


def test_blocks_without_near_values_stop_early(monkeypatch):
    values, looks = np.random.default_rng(2).integers(0, 1 << 63, 100, dtype=np.uint64), []
    over = simhash._over
    monkeypatch.setattr(simhash, "_over", lambda *a: looks.append(1) or over(*a))
    assert (simhash.within_radius(values, 2) == np.eye(100, dtype=bool)).all()
    assert len(looks) < 8
