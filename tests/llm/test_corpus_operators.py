"""Corpus operators against brute-force versions, round trips and odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (
    decontamination,
    language,
    line_dedup,
    packing,
    personal_data,
    quality,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from tillroll.llm.recent import Recent
from tillroll.llm.tokenizer import encoder, tokenizer_json
from tillroll.sources.workspace import new_run_dir

WORDS = "river stone market window garden paper silver morning bridge village carpet engine winter letter".split()
CLASHING = "n_tokens quality n_removed personal component_id later_copy _gone_id _leak_id".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ly", str(pick.randint(0, 99))]) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, prose(1, 20_000)), (5, prose(2, 60)), (5, prose(2, 60)), (6, prose(2, 60)),
       (None, prose(3, 60)), (7, "É 日本語 \U0001f600 +1 (855) 555-0100 a@b.example"), (8, "x" * 50_000)]


def table(spark, rows, extra=()):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs.selectExpr("*", *(f"1 AS {c}" for c in extra))


def test_repeated_and_nearly_repeated_lines_stay_once(spark):
    line, other = prose(4, 40), prose(5, 40)
    rows = [(1, f"{line}\n}}\n{other}"), (2, f"{line.replace('river', 'rover', 1)}\n}}\nnew words only here"), (3, line)]
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(table(spark, rows, CLASHING)).collect()}
    assert got[1]["text"] == rows[0][1]
    assert got[2]["text"] == "}\nnew words only here"
    assert got[3]["text"] == ""
    assert [r["doc_id"] for r in line_dedup.without_emptied(table(spark, rows)).orderBy("doc_id").collect()] == [1, 2]


def test_a_definition_is_compared_once_and_not_for_every_text():
    class Counted(str):
        compared = 0
        __hash__ = str.__hash__

        def __eq__(self, other):
            Counted.compared += 1
            return str.__eq__(self, other)

    definition = tokenizer_json(token_files.TOKENIZER)
    known, copy = encoder(Counted(definition)), Counted(definition)
    assert all(encoder(copy) is known for _ in range(5))
    assert Counted.compared <= 1


def test_values_needed_once_do_not_displace_those_in_use():
    class Lengths(Recent):
        computed = 0

        def compute(self, key):
            self.computed += 1
            return len(key)

    lengths = Lengths(100)
    assert [lengths["river"] for _ in range(3)] == [5, 5, 5]
    for k in range(1000):
        assert lengths[f"once {k}"] == len(f"once {k}")
        assert len(lengths) + len(lengths.older) <= 300
    assert lengths["river"] == 5 and lengths.computed == 1001
    for k in range(1000):
        assert lengths[f"twice {k}"] == lengths[f"twice {k}"] == len(f"twice {k}")
        assert len(lengths) + len(lengths.older) <= 300


def test_packing_plans_reach_spark_without_python_workers(spark, monkeypatch):
    made, create = [], type(spark).createDataFrame
    pieces = table(spark, ODD).selectExpr("doc_id", "0 AS piece", "cast(length(coalesce(text, '')) % 4096 + 1 AS bigint) AS length")
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **b: made.append(create(*a, **b)) or made[-1])
    for rows in (pieces, pieces.limit(0)):
        assert packing.packed(rows).count() == rows.count()
    assert len(made) == 4 and all("PythonRDD" not in df._jdf.queryExecution().toRdd().toDebugString() for df in made)


def test_lines_are_taken_out_once_for_each_document(spark):
    plan = line_dedup.without_emptied(table(spark, [(1, prose(4, 40)), (2, prose(4, 40))]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_lines_that_share_several_buckets_are_compared_once(spark, monkeypatch):
    """Lines too unlike to be linked, each of which meets the first one in more than one bucket."""
    lines, seen = [prose(20 + k, 40) for k in range(4)], []
    hashed = sorted(r["h"] for r in line_dedup._lines(table(spark, list(enumerate(lines)))).select("h").collect())
    met = spark.createDataFrame([(h, [1, 2, 3]) for h in hashed], "h bigint, keys array<bigint>")
    between = line_dedup._links_between_groups
    monkeypatch.setattr(line_dedup, "_links_between_groups", lambda members, *others: seen.append(members.count()) or between(members, *others))
    assert line_dedup.line_groups(table(spark, list(enumerate(lines))), met).count() == 0
    assert seen == [len(lines)]


def test_short_lines_go_if_they_are_equal(spark):
    rows = [(1, "Home\n}\nLog in\n12"), (2, "Home\n}\nLog on\n12"), (3, "Log in\n\nHome")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("}\nLog on\n12", 1), 3: ("", 2)}


def test_line_links_equal_those_of_all_pairs(spark):
    """Variants of one line whose similarities lie around the threshold, more than one block can hold."""
    pick, base = random.Random(9), prose(6, 30).split()
    lines = set()
    while len(lines) < line_dedup.BLOCK + 100:
        words = list(base)
        for k in pick.sample(range(30), pick.randint(1, 4)):
            words[k] = pick.choice("abcdefgh") * 4
        lines.add(" ".join(words))
    lines = sorted(lines)
    sets, root = [line_dedup.shingles(x) for x in lines], list(range(len(lines)))
    sizes = np.array([len(s) for s in sets])
    common = np.array([[len(a & b) for b in sets] for a in sets])
    ours = np.arange(len(lines)) % 3 == 0
    line, number = line_dedup.shingle_rows(lines)
    assert (np.bincount(line) == sizes).all()
    assert (line_dedup.common_shingles(line, number, ours) == common[ours][:, ~ours]).all()
    near = common >= line_dedup.SIMILARITY * (sizes[:, None] + sizes[None, :] - common)
    for a, b in zip(*np.nonzero(near)):
        root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root] if root[a] != root[b] else root
    left = line_dedup.without_repeated_lines(table(spark, list(enumerate(lines)))).where("text <> ''").count()
    assert len(set(root)) <= left <= len(set(root)) + 3


def test_simhash_groups_equal_those_of_all_pairs(spark):
    rows = [(k, " ".join(prose(k % 40, 80).split()[: 80 - k // 40])) for k in range(120)]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(table(spark, rows)).collect()}
    marks, want = [simhash.fingerprint(t) & (1 << 64) - 1 for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= simhash.RADIUS and want[a] != want[b]:
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    assert got == dict(enumerate(want))


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    same, other, third = prose(10, 60), prose(11, 60), prose(12, 60)
    rows = [(5, same), (5, same), (None, same), (6, same), (None, other), (None, other), (7, third), (7, other + " ")]
    left = simhash.one_per_group(table(spark, rows, CLASHING)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == sorted([(5, same), (7, other + " "), (7, third)])


def test_leaks_are_found_with_other_numbers_and_names(spark):
    item = "Anna has 12 apples and gives Tom 5 apples so how many apples does Anna keep after walking 3 km home"
    around = prose(7, 30)
    rows = [(1, f"{around} {item} {around}"), (2, item.replace("Anna", "Mary").replace("12", "40")),
            (3, item.replace("Anna", "Mary", 1).replace("apples", "pears")), (4, around), (5, item.lower()[:40])]
    items = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "too short")], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(table(spark, rows), items).collect()} == {(1, 7), (2, 7)}
    assert [r["doc_id"] for r in decontamination.without_leaks(table(spark, rows, CLASHING), items).orderBy("doc_id").collect()] == [3, 4, 5]


def test_leaks_are_found_in_other_letter_case_and_with_longer_names(spark):
    item = "Anna has 12 apples and gives Tom 5 apples so how many apples does Anna keep after walking 3 km home"
    texts = [item.upper(), item.lower(), item.replace("Anna", "Mary Ann"), item.title(), item.lower().replace("apples", "pears")]
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = decontamination.benchmark_leaks(table(spark, list(enumerate(texts))), items).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2, 3}


def test_several_copies_with_other_values_are_a_leak(spark):
    item = "Anna has 12 apples and gives Tom 5 apples so how many apples does Anna keep after walking 3 km home"
    copies = [item.replace("Tom 5", other) for other in ("Jim 4", "Bob 9", "Eve 7")]
    rows = [(1, ". ".join(copies[:2])), (2, f"{copies[0]}. {prose(8, 50)}. {copies[1]}. {copies[2]}")]
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert {r["doc_id"] for r in decontamination.benchmark_leaks(table(spark, rows), items).collect()} == {1, 2}


def test_patterns_equal_plain_regular_expressions():
    pick = random.Random(1)
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for _ in range(3000):
        text = "".join(pick.choice("12 0.-+(@ab)é") for _ in range(pick.randint(1, 40)))
        want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
        want += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if personal_data.is_card(digits(m))]
        want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        assert personal_data.pattern_spans(text) == sorted(want)


def test_span_field_separates_values_that_run_together():
    text, model = "call +1 (855) 555-0100 4111111111111111 before 2024-10-11", personal_data.trained_field()
    usual, more = personal_data.personal_spans(text, model)
    assert usual == [] and [(personal_data.KINDS[k], text[a:b]) for a, k, b in more] == [
        ("phone", "+1 (855) 555-0100"), ("card", "4111111111111111")]


@pytest.mark.parametrize("name", [token_counts.TOKENIZER, token_files.TOKENIZER])
def test_token_counts_equal_the_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    got = token_counts.with_token_counts(table(spark, ODD), tokenizer_json(name)).collect()
    assert all(r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in got)


def test_token_files_give_back_every_document(spark):
    definition = tokenizer_json(token_files.TOKENIZER)
    tokenizer = Tokenizer.from_str(definition)
    got = token_files.read_documents(token_files.write_token_files(table(spark, ODD), definition, new_run_dir(spark, "files"))).orderBy("start").collect()
    place = 0
    texts = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, (doc_id, text) in zip(got, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, place, ids)
        place += len(ids)


def test_packed_sequences_are_gapless_and_complete(spark):
    rows = [(k, prose(k, 20 + 97 * k % 3000)) for k in range(150)] + ODD
    pieces = packing.packed_pieces(table(spark, rows, CLASHING)).collect()
    sequences = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= -(-sum(r["length"] for r in pieces) // packing.SEQUENCE_TOKENS) + 1


def test_quality_rules_do_not_depend_on_their_order():
    texts = [t or "" for _, t in ODD] + ["same words here " * 40, "LOUD " * 80, prose(3, 70)]
    verdicts = [[quality.first_rejection(rules, quality.Measures(t)) is None for t in texts] for rules in (quality.RULES, quality.RULES[::-1])]
    assert verdicts[0] == verdicts[1] and verdicts[0][-1] and not verdicts[0][-2]


def test_languages_and_toxicity_are_learned(spark):
    other = str.maketrans("aeiou", "uoaei")
    rows = [(k, prose(k, 40).translate(other) if k % 2 else prose(k, 40), "de" if k % 2 else "en") for k in range(120)]
    model = language.train_languages(spark.createDataFrame(rows[:80], "doc_id bigint, text string, lang string"))
    assert all(model.predict(text)[0] == lang for _, text, lang in rows[80:])
    assert model.predict("12 !") == ("und", 0.0)
    labelled = [(k, prose(k, 40) + (" grumblefoo" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(160)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(labelled, "doc_id bigint, text string, toxic int"))
    assert lexicon.score(prose(500, 40) + " gRumbl3f00") > 0.5 > lexicon.score(prose(501, 40))
    assert lexicon.score("") < 0.5


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_rows_pass_every_operator(spark, rows):
    docs = table(spark, rows, CLASHING)
    items = spark.createDataFrame([(1, prose(2, 60))], "item_id bigint, text string")
    definition = tokenizer_json(token_counts.TOKENIZER)
    for made in (line_dedup.without_repeated_lines(docs), personal_data.with_personal_data(docs), quality.rule_report(docs),
                 token_counts.with_token_counts(docs, definition), simhash.near_duplicate_groups(docs)):
        assert made.count() == len(rows)
    assert decontamination.without_leaks(docs, items).count() == len(rows) - 3 * bool(rows)
    assert len(simhash.one_per_group(docs).collect()) <= len(rows)


def test_pipeline_keeps_clean_documents(spark):
    folder, item = new_run_dir(spark, "test-corpus"), prose(900, 30)
    clean = [(k, prose(100 + k, 120)) for k in range(8)]
    rows = clean + [(50, clean[0][1]), (51, prose(200, 60) + " " + item), (52, "too short"), (53, None)]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {k for k, _ in clean}
    assert all(zlib.crc32(b"") != r["ids_crc32"] for r in packed)
