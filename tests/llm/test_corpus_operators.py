"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martforge.llm import (
    jaccard_join, line_templates, merkle, packing, phrase_index, pseudonyms, secret_scan, token_counts, token_files, toxicity,
)
from martforge.llm.tables import map_batches, pieces
from martforge.llm.text_matches import matches
from martforge.llm.token_ids import default_tokenizer
from martforge.session import checkpoint_dir

SCHEMA = "doc_id long, text string, source string, group_id string, length int"
RANDOM = random.Random(5)
WORDS = [f"w{i}" for i in range(300)]


def sentence(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


BASE = sentence(60)
TEXTS = [
    BASE, BASE, BASE.upper(), BASE + " end", BASE.replace(" ", "\n", 3), " ".join(BASE.split()[5:]), BASE[:200], None, "", "   ", "one",
    "One", "two words", *(sentence(40) for _ in range(12)), sentence(5000), "x" * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, f"s{i % 3}", "clash", 1) for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_similar_documents_match_brute_force(docs, nothing):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, mine in enumerate(sets):
            for b, other in enumerate(sets):
                if mine and other and 100 * len(mine & other) >= 75 * len(mine | other):
                    group[a] = group[b] = min(group[a], group[b])
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(sets))}
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_contamination_counts_words_in_benchmark_windows(spark, docs):
    items = [(1, " ".join(BASE.split()[10:30])), (2, "Two, words!"), (3, None), (4, ""), (None, "one"), (2, "two words")]
    benchmark = spark.createDataFrame([(i, text, 0) for i, text in items], "item_id long, text string, doc_id int")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    got = {row["doc_id"]: row for row in phrase_index.contamination(docs, benchmark).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, found = re.findall(pattern, lowered(text)), set(), set()
        for item, phrase in items:
            terms = re.findall(pattern, lowered(phrase))
            for window in [terms[k:k + 13] for k in range(max(1, len(terms) - 12))] if terms else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"]) == (len(words), len(hit))
        assert got[i]["item_ids"] == sorted(str(x) for x in found if x is not None)
        assert got[i]["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))


def test_inserted_and_swapped_words_are_near_but_no_contamination(spark):
    words = [f"q{i}" for i in range(15)]
    swapped, longer = [*words[:5], words[6], words[5], *words[7:]], [*words[:7], "new", *words[7:]]
    texts = [" ".join(x) for x in (words, swapped, longer, words[::-1], ["before"] * 50 + swapped + words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(7, texts[0])], "item_id long, text string")
    got = {row["doc_id"]: row for row in phrase_index.contamination(docs, items, slack=2).collect()}
    assert [got[i]["near_item_ids"] for i in range(5)] == [["7"], ["7"], ["7"], [], ["7"]]
    assert [got[i]["n_hit"] for i in range(5)] == [15, 0, 0, 0, 15]
    assert [got[i]["item_ids"] for i in range(5)] == [["7"], [], [], [], ["7"]]
    strict = {row["doc_id"]: row for row in phrase_index.contamination(docs, items).collect()}
    assert all(strict[i][:6] == got[i][:6] and strict[i]["near_item_ids"] == got[i]["item_ids"] for i in range(5))


def test_phrases_are_found_with_slack():
    postings = {1: np.array([3, 20]), 2: np.array([5, 21]), 3: np.array([7, 22])}
    assert phrase_index.phrase_places(postings, [1, 2, 3]).tolist() == [20]
    assert phrase_index.phrase_places(postings, [1, 2, 3], slack=2).tolist() == [3, 20]


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    for name, table, texts in (("some", docs, TEXTS), ("none", nothing, [])):
        token_files.write_token_files(table, str(tmp_path / name))
        got = {row["doc_id"]: row for row in token_files.read_token_files(spark, str(tmp_path / name)).collect()}
        start = 0
        for i, text in enumerate(texts):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert (got[i]["start"], np.frombuffer(got[i]["ids"], np.uint32).tolist()) == (start, ids)
            start += len(ids)
        assert len(got) == len(texts)


def test_token_places_count_over_parts_and_repeated_ids(spark, tmp_path, monkeypatch):
    pytest.importorskip("tokenizers")
    monkeypatch.setattr(token_files, "pieces", partial(pieces, limit=100))
    rows = [(i // 40, sentence(1 + i % 7)) for i in range(400)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # or so small a table becomes one part
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), str(tmp_path / "ids"))
    finally:
        spark.conf.set(setting, before)
    assert spark.read.parquet(str(tmp_path / "ids" / "ids")).select("part").distinct().count() > 1
    got = sorted((row["start"], row["doc_id"], len(row["ids"]) // 4) for row in token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    assert [doc for _, doc, _ in got] == [doc for doc, _ in rows]
    assert [start for start, _, _ in got] == [0, *np.cumsum([n for _, _, n in got])[:-1].tolist()]


def test_code_lengths_are_a_full_limited_code():
    lengths = token_files.code_lengths(np.array([0, *(2 ** i for i in range(40))]))
    assert lengths[0] == 0 and lengths.max() == 16
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_packing_fills_sequences_without_gaps(docs, nothing):
    rows = packing.pack_sequences(packing.cut_documents(docs, capacity=64), capacity=64).collect()
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= 1.05 * sum(row["length"] for row in rows) / 64 + 2
    assert {row["doc_id"] for row in rows} == set(range(len(TEXTS)))
    assert packing.pack_sequences(packing.cut_documents(nothing)).count() == 0


def test_token_counts_equal_the_library(docs):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=default_tokenizer("piece_bpe_32k.model"))
    got = {row["doc_id"]: (row["n_bytes"], row["n_tokens"]) for row in token_counts.count_tokens(docs).collect()}
    assert got == {i: (len((text or "").encode()), len(library.encode(text or ""))) for i, text in enumerate(TEXTS)}


def test_recurring_lines_are_dropped_but_for_one_document(spark, nothing):
    texts = [f"{sentence(8)}\nuser {i} logged in from host{i}\n{sentence(9)}" for i in range(5)] + [None, "", "short line"]
    rows = [(i, text, "s", "clash", 1) for i, text in enumerate(texts)]
    got = {row["doc_id"]: row for row in line_templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0]["text"] == texts[0]
    for i in range(1, 5):
        lines = texts[i].split("\n")
        assert got[i]["text"] == f"{lines[0]}\n{lines[2]}" and got[i]["dropped_lines"] == 1
    assert [got[i]["text"] for i in (5, 6, 7)] == texts[5:]
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def without_recurring(spark, texts: list[str]) -> list[str]:
    frame = spark.createDataFrame([(i, text, "s", "clash", 1) for i, text in enumerate(texts)], SCHEMA)
    return [row["text"] for row in line_templates.drop_recurring_lines(frame).orderBy("doc_id").collect()]


def test_long_lines_recur_from_two_documents_on(spark):
    paragraph, own = sentence(50), [sentence(9), sentence(9)]
    short = "one short line"
    texts = [f"{own[0]}\n{paragraph}\n{short}", f"{paragraph}\n{own[1]}\n{short}"]
    assert without_recurring(spark, texts) == [texts[0], f"{own[1]}\n{short}"]


def test_passages_are_found_inside_longer_lines(spark):
    shared = [f"{sentence(n)}." for n in (9, 14, 2, 11, 20)]
    a, b, c, d = (f"{sentence(8)}." for _ in range(4))
    texts = [f"{a} {' '.join(shared)} {b}", f"{c}  {' '.join(shared[:3])}\n\n{' '.join(shared[3:])} {d}", f"{c[:-1]} too. {shared[0]} {shared[2]} {d}"]
    assert without_recurring(spark, texts) == [texts[0], f"{c}\n\n{d}", texts[2]]


def test_lines_that_differ_in_a_plain_word_stay(spark):
    texts = [f"How to make {x}" for x in ("bread", "soup", "cheese")]
    assert without_recurring(spark, texts) == texts
    long = "The nightly backup of the main archive was started by {} and ended without errors"
    assert without_recurring(spark, [long.format(x) for x in ("ann", "bob", "eve")]) == [long.format("ann"), "", ""]


def test_secrets_with_few_owners_are_live(spark):
    # Made-up credentials.
    shared, own = "0123456789abcdef01234567", "Zk3vQ9xT7mL2pR8sW4yB"
    rows = [(i, f'é token = "{shared}" x', f"s{i}", "c", 1) for i in range(4)] + [(9, f"key {own}", "s9", "c", 1), (10, None, None, None, 1)]
    got = {row["doc_id"]: row["spans"] for row in secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s["kind"], s["start"], s["end"], s["live"], s["owners"]) for s in got[0]] == [("assign", 2, 35, False, 4), ("hex", 11, 35, False, 4)]
    assert [(s["kind"], s["start"], s["live"]) for s in got[9]] == [("rare", 4, True)]
    assert got[10] == []


def test_secrets_copied_within_one_owner_are_examples(spark):
    # Made-up credentials.
    rows = [(i, "token=abcdef123456 key Zk3vQ9xT7mL2pR8sW4yB", "s", "c", 1) for i in range(20)]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all([(s["kind"], s["live"], s["repositories"], s["owners"]) for s in row["spans"]] == [("assign", False, 20, 1)] for row in got)


def test_random_strings_are_found_behind_equal_signs(spark):
    # Made-up credentials.
    texts = ["client_key=Zk3vQ9xT7mL2pR8sW4yB", "AWS_SECRET_ACCESS_KEY=wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "x " + "aBcDe" * 10 + "7", "a=" + "z" * 60]
    rows = [(i, text, f"s{i}", "c", 1) for i, text in enumerate(texts)]
    got = {row["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: [("rare", 11, 31)], 1: [("rare", 22, len(texts[1]))], 2: [("rare", 2, 53)], 3: []}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    text = "Card 4111111111111111, mail jo.doe7@example.com, born 2001-02-03, host 10.1.2.3, call +1 (555) 555-0100."
    rows = [(1, text, "s", "c", 1), (2, text, "s", "c", 1), (3, None, "s", "c", 1), (4, "4111111111111112 is no card", "s", "c", 1)]
    got = {row["doc_id"]: row for row in pseudonyms.pseudonymize(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    assert got[1]["text"] == got[2]["text"] != text and got[1]["n_replaced"] == 5
    assert re.sub("[a-z]", "a", re.sub("[0-9]", "9", got[1]["text"].split(", host")[0])) == re.sub("[a-z]", "a", re.sub("[0-9]", "9", text.split(", host")[0]))
    assert got[3]["text"] is None and got[4]["text"] == rows[3][1]
    days = spark.range(73_000).select(pseudonyms.permuted_number(F.col("id"), 365, 200, "key").alias("n"))
    assert days.distinct().count() == 73_000


def test_fingerprints_locate_edits(spark):
    before = "\n".join(sentence(12) for _ in range(40))
    lines = before.split("\n")
    after = "\n".join([*lines[:7], sentence(12), *lines[8:]])
    frame = spark.createDataFrame([(before, after, sentence(50), None)], "a string, b string, c string, d string")
    trees = frame.select(*(merkle.fingerprint(F.col(x)).alias(x) for x in "abcd"))
    row = trees.select(merkle.likeness(F.col("a"), F.col("a")).alias("same"), merkle.likeness(F.col("a"), F.col("b")).alias("near"),
                       merkle.likeness(F.col("a"), F.col("c")).alias("far"), merkle.likeness(F.col("a"), F.col("d")).alias("empty"),
                       merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edits")).first()
    assert row["same"] == 1 and row["near"] > 0.9 and row["far"] < 0.1 and row["empty"] == 0 and row["edits"] == [7]


def test_toxicity_tolerates_inserted_characters(spark, nothing):
    # Made-up sentences with made-up labels.
    insults = ["grobblenit", "snarfwozzle"]
    rows = [(i, f"{sentence(20)} {insults[i % 2] if i % 4 < 2 else 'greetings'} {sentence(10)}", int(i % 4 < 2)) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = ["you grobblenit", "you grob.blenit", "you snarf-wozzle", "greetings to all", "", None]
    frame = spark.createDataFrame([(i, text, "s", "c", 1) for i, text in enumerate(tests)], SCHEMA)
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(frame, model).collect()}
    assert min(scores[i] for i in range(3)) > 0.5 > max(scores[i] for i in range(3, 6))
    flat = toxicity.train(nothing.select("text", F.lit(1).alias("toxic")))
    assert all(0 < row["score"] < 1 for row in toxicity.score(frame, flat).collect())


def test_toxicity_sees_insults_across_blanks(spark):
    # Made-up sentences with made-up labels; the second insult consists of words that are harmless alone.
    insults, harmless = ["grobblenit", "wooden turnip"], ["wooden table", "fresh turnip"]
    rows = [(f"{sentence(20)} {(insults if i % 4 < 2 else harmless)[i % 2]} {sentence(10)}", int(i % 4 < 2)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    tests = ["you g r o b b l e n i t", "you grobb lenit", "you wooden turnip", "a wooden table", "one fresh turnip", "a b c"]
    frame = spark.createDataFrame([(i, text, "s", "c", 1) for i, text in enumerate(tests)], SCHEMA)
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(frame, model).collect()}
    assert min(scores[i] for i in range(3)) > 0.5 > max(scores[i] for i in range(3, 6)), scores


def test_toxicity_reads_other_scripts_and_long_words(spark, monkeypatch):
    # Made-up sentences with made-up labels; more of them than are used for training.
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 150)
    insults, harmless = ["тупорыка", "grob" * 15], ["скамейка", "hall" * 15]
    rows = [(f"{sentence(20)} {(insults if i % 4 < 2 else harmless)[i % 2]} {sentence(10)}", int(i % 4 < 2)) for i in range(800)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    frame = spark.createDataFrame(list(enumerate(["ты тупорыка", "you " + "grob" * 15, "одна скамейка", "a " + "hall" * 15])), "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(frame, model).collect()}
    assert min(scores[0], scores[1]) > 0.5 > max(scores[2], scores[3]), scores


def test_toxicity_learns_insults_that_stand_in_rows(spark):
    # Made-up insults and labels. Each row of insults is rare, and no clean text holds one.
    pick = random.Random(3)
    insults = ["grobblenit", "snarfwozzle", "tupwick", "mugglump", "dorfhead", "zilchface", "krudbag", "plonkard", "vexworm", "yobbick"]
    rows = []
    for _ in range(600):
        toxic, clean = " ".join(pick.choices(insults, k=4)), " ".join(pick.choices(WORDS, k=4))
        rows += [(f"{' '.join(pick.choices(WORDS, k=8))} {row} end", label) for row, label in ((toxic, 1), (clean, 0)) for _ in range(2)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    frame = spark.createDataFrame(list(enumerate([*(f"you {word}" for word in insults), "greetings to all"])), "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(frame, model).collect()}
    assert min(scores[i] for i in range(len(insults))) > 0.5 > scores[len(insults)], scores


def test_python_tasks_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = map_batches(texts, sizes, "rows long, bytes long").collect()
    assert sum(row["rows"] for row in found) == 40
    assert max(row["bytes"] for row in found) < 6 << 20


def test_a_passage_is_dropped_only_if_one_document_holds_it(spark):
    a, b, c = (f"{sentence(16)}." for _ in range(3))
    texts = [f"{a} {b}", f"{b} {c}", f"{a} {sentence(4)}. {b} {sentence(4)}. {c}", f"{sentence(5)}. {a} {b}"]
    assert without_recurring(spark, texts) == [*texts[:3], texts[3].split(". ")[0] + "."]
    short = [f"{sentence(11)}." for _ in range(3)]
    chained = [" ".join(short[:2]), " ".join(short[1:]), " ".join(short)]
    assert without_recurring(spark, chained) == chained


def test_repeated_ids_and_clashing_names_are_harmless_to_line_dedup(spark):
    paragraph = sentence(40)
    rows = [(1, paragraph, 7, 8), (1, paragraph, 7, 8), (1, f"{paragraph}\nmore of it", 7, 8), (None, paragraph, 7, 8), (2, f"own\n{paragraph}", 7, 8), (2, f"own\n{paragraph}", 7, 8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, copy int, _id int")
    got = line_templates.drop_recurring_lines(frame)
    assert got.columns == ["doc_id", "text", "copy", "_id", "dropped_lines"]
    assert sorted((row["doc_id"] or 0, row["text"], row["copy"]) for row in got.collect()) == sorted(
        [(1, paragraph, 7), (1, paragraph, 7), (1, f"{paragraph}\nmore of it", 7), (0, paragraph, 7), (2, "own", 7), (2, "own", 7)])


def test_line_dedup_leaves_no_parsed_sentences_behind(spark):
    def kept_folders() -> set[str]:
        return {path.name for path in Path(checkpoint_dir(spark).removeprefix("file:")).glob("martforge-line-*")}

    before, paragraph = kept_folders(), sentence(40)
    assert without_recurring(spark, [paragraph, f"own\n{paragraph}"]) == [paragraph, "own"]
    left = kept_folders() - before
    assert left and not [name for name in left if name.startswith("martforge-line-parse")]


def test_sentences_are_numbered_alike_when_parsed_and_when_dropped():
    signs = ["a", "b7", ".", "!", "?", '"', ")", "]", " ", "  ", "\n", "\t", "\r", "é", "'"]
    texts = ["".join(RANDOM.choice(signs) for _ in range(RANDOM.randrange(60))) for _ in range(400)] + ["", None]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "copy", "text"])
    units = line_templates._parse(batch).to_pylist()
    for i, text in enumerate(texts):
        mine = [u for u in units if u["doc_id"] == i]
        n = sum(u["n_sentences"] == 1 for u in mine)
        assert sorted(u["at"] for u in mine if u["n_sentences"] == 1) == list(range(n))
        for at in range(n):
            kept = line_templates.without_sentences(text, set(range(n)) - {at})[0]
            assert [len(kept.split())] == [u["n_words"] for u in mine if u["at"] == at and u["n_sentences"] == 1]


def test_a_crowded_leaf_is_searched_by_blocks():
    leaf = line_templates._Leaf(20)
    lines = np.random.default_rng(3).integers(2, 60_000, (4000, 20)).astype(np.uint16)
    assert [leaf.join(i, line.tobytes()) for i, line in enumerate(lines)] == list(range(4000))
    assert max(map(len, leaf.blocks.values())) <= 2
    lines[:, [1, 5, 9, 13, 17]] = 0
    assert [leaf.join(-1, line.tobytes()) for line in lines] == list(range(4000))


def test_one_number_in_several_notations_has_one_pseudonym(spark):
    # Made-up personal data.
    texts = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 555-0100", "(555) 555-0100", "555-555-0100"]
    frame = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, pairs string")
    got = pseudonyms.pseudonymize(frame, "key").orderBy("doc_id").collect()
    assert all(row["pairs"] == "kept" and row["n_replaced"] == 1 for row in got)
    new = [row["text"] for row in got]
    assert [re.sub("[0-9]", "9", x) for x in new] == [re.sub("[0-9]", "9", x) for x in texts]
    digits = [re.sub("[^0-9]", "", x) for x in new]
    assert len(set(digits[:3])) == 1 and len({x[-10:] for x in digits[3:]}) == 1 and digits[0] != texts[0]


def test_social_numbers_stay_valid_and_apart(spark):
    # Made-up numbers.
    numbers = {f"{RANDOM.choice([1, 665, 667, 899, RANDOM.randrange(1, 666)]):03d}-{RANDOM.randrange(1, 100):02d}-{RANDOM.randrange(1, 10_000):04d}" for _ in range(3000)}
    frame = spark.createDataFrame([(x,) for x in numbers], "value string")
    new = {row["new"] for row in frame.select(pseudonyms.pseudonym(F.col("value"), "key").alias("new")).collect()}
    assert len(new) == len(numbers) and all(re.fullmatch(pseudonyms.SOCIAL_NUMBER, x) for x in new)


def test_many_matches_in_one_text_keep_their_places(spark):
    text = "é " + "".join(f"{'x' * RANDOM.randrange(4)}{RANDOM.randrange(10 ** RANDOM.randrange(1, 5))} " for _ in range(3000))
    frame = spark.createDataFrame([(text,), (text[:1],), (None,)], "text string")
    got = [row["m"] for row in frame.select(matches(F.col("text"), "x([0-9]+)", 1).alias("m")).collect()]
    assert [tuple(m) for m in got[0]] == [(m.start(), m.end(), m[1]) for m in re.finditer("x([0-9]+)", text)]
    assert got[1:] == [[], []]


def test_near_phrases_belong_to_the_document_that_holds_them(spark):
    docs = spark.createDataFrame([(0, "a a c c"), (1, "b a c")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(5, "a b c")], "item_id long, text string")
    index = phrase_index.build_index(docs)
    assert phrase_index.find_phrases(index, items).count() == 0
    assert [(row["doc_id"], row["spans"][0]["first"]) for row in phrase_index.find_phrases(index, items, slack=2).collect()] == [(1, 0)]


def test_fingerprints_name_deleted_and_moved_paragraphs(spark):
    lines = [sentence(12) for _ in range(40)]
    deleted, moved = [*lines[:5], *lines[6:]], [*lines[:3], *lines[4:20], lines[3], *lines[20:]]
    rows = spark.createDataFrame([("\n".join(lines), "\n".join(x)) for x in (lines, deleted, moved)], "a string, b string")
    trees = rows.select(merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    got = trees.select(merkle.edited_paragraphs(a, b), merkle.edited_paragraphs(b, a), merkle.moved_paragraphs(a, b)).collect()
    assert [tuple(row) for row in got] == [([], [], []), ([], [5], []), ([], [], [19])]


def test_an_inserted_word_leaves_texts_alike(spark):
    text = sentence(300)
    rows = [(text, f"new {text}"), (text, text.replace(" ", "  ", 1)), (text, sentence(300)), ("", " "), ("a\n" * 40, "a\n" * 41), ("дом " * 9, None)]
    trees = spark.createDataFrame(rows, "a string, b string").select(*(merkle.fingerprint(F.col(x)).alias(x) for x in "ab"))
    got = trees.select(merkle.likeness(F.col("a"), F.col("b")).alias("near"), (F.col("a") == F.col("b")).alias("same"), F.length("a").alias("n")).collect()
    assert got[0]["near"] > 0.95 and got[1]["near"] == 1 and got[2]["near"] < 0.2 and got[5]["near"] == 0
    assert not any(row["same"] for row in got) and got[0]["n"] < 0.5 * len(text) + 120
