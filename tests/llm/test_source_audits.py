"""Mixing of sources and audits of filters and of word use, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from martforge.llm import filter_audit, source_divergence, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, part string, size int, term string, copies string"
RANDOM = random.Random(11)
WORDS = ["Été", "naïve", "один", "ORDER", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnop")]


def text(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, range(len(WORDS), 0, -1), k=n))


COPIED = text(220)
TEXTS = [
    COPIED, COPIED, "", None, None, "   \n", "WORD", "word " * 300, "#" + text(250), text(1) + " " + text(2), "x" * 5000, text(20_000),
    "1 2 3", *(text(RANDOM.randint(1, 400)) for _ in range(60)), *([text(210)] * 40),
]
ROWS = [(i, body, [None, "", "en", "de"][i % 4 if i % 3 else 2], [None, "", "a", "b", "ß"][i % 5 if i % 2 else 3]) for i, body in enumerate(TEXTS)]
ROWS.append((len(ROWS), None, "fr", "alone"))
LABELS = [(i, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for i in range(0, 60)] + [(3, 1, 1), (None, 1, 1), (9999, 1, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash", 1, "clash", "clash") for row in ROWS], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_every_filter_order_matches_brute_force(docs, nothing, labels):
    good, toxic = ({row[0] for row in LABELS if row[column] == 1} for column in (1, 2))
    seen, parts = set(), defaultdict(list)
    for i, body, _, source in ROWS:
        body = body or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", body)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", body)) > 2 * len(body), "D": bool(re.search("[#$%&*|]", body)), "E": body in seen}
        seen.add(body)
        parts[source or ""].append((i, {name for name, failed in fails.items() if failed}))
    expected = {}
    for part, members in parts.items():
        removed_at = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i, failed in left if name in failed]
                left = [member for member in left if name not in member[1]]
                removed_at[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed for _, failed in members) - len(gone),
                    sum(failed == {name} for _, failed in members), len(good & set(gone)), len(toxic & set(gone))]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                expected[part, "".join(order), step].append(removed_at[name])
    audit = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels))
    assert {tuple(row[:3]): list(row[3:]) for row in audit.collect()} == expected
    assert filter_audit.audit_orders(filter_audit.failure_counts(nothing, labels.limit(0))).count() == 0


def test_repeated_ids_leave_one_original(spark, labels):
    docs = spark.createDataFrame([(1, "same", "s"), (1, "same", "s"), (None, "other", "s")], "doc_id long, text string, source string")
    counts = {row["failed"]: row["docs"] for row in filter_audit.failure_counts(docs, labels).where("docs > 0").collect()}
    assert counts == {1: 2, 1 | filter_audit.COPY: 1}


def test_divergences_match_brute_force(docs, nothing, monkeypatch):
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)
    for _, body, lang, source in ROWS:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", body or "")]
        occurrences[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    expected = {}
    for lang, holding in documents.items():
        kept = [term for term, n in holding.items() if n >= 3]

        def shares(counts: Counter) -> dict[str, int]:
            words = sum(counts[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counts[term] + 1) // words for term in kept}

        sources = {source: shares(counts) for (of, source), counts in occurrences.items() if of == lang}
        whole = shares(sum((counts for (of, _), counts in occurrences.items() if of == lang), Counter()))
        for source, mine in sources.items():
            pairs = {other: sum((mine[t] - q[t]) ** 2 // q[t] for t in kept) for other, q in sources.items() if other != source}
            typical = {t: (mine[t] - whole[t]) ** 2 // whole[t] for t in kept if occurrences[lang, source][t] and mine[t] > whole[t]}
            for part, values, limit in (("pair", pairs, None), ("term", typical, 10)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:limit]
                expected.update({(lang, source, part, item): (value, rank) for rank, (item, value) in enumerate(ranked, 1)})
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", 20)
    report = source_divergence.divergence_report(docs, top_terms=10)
    assert {tuple(row[:4]): tuple(row[4:]) for row in report.collect()} == expected
    assert source_divergence.divergence_report(nothing).count() == 0


def test_bitmaps_compared_in_small_steps(docs, monkeypatch):
    batches = source_divergence.SourceTerms(docs).bitmaps().toArrow().combine_chunks().to_batches()
    whole = list(source_divergence._common_terms(iter(batches)))
    monkeypatch.setattr(source_divergence, "PAIRS_AT_ONCE", 50)
    assert whole and list(source_divergence._common_terms(iter(batches))) == whole


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, text(RANDOM.choice([1, 3, 10, 30, 100])), None, "abcde"[min(4, i % 9)]) for i in range(3000)]
    rows += [(3000 + i, body, None, None) for i, body in enumerate(["", None, " ", "one", text(5000)])] + [(7, "twice", None, "a")] * 2
    docs = spark.createDataFrame([(*row, "clash", 1, "clash", "clash") for row in rows], SCHEMA)
    mixed = source_mix.mix_sources(docs)
    got = mixed.collect()
    assert Counter((row["doc_id"], row["size"]) for row in got) == Counter((i, len((body or "").split())) for i, body, *_ in rows)
    assert all(0 <= row["copies"] <= 2 for row in got)
    own, taken, target = Counter(), Counter(), {}
    for row in got:
        own[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
        target[row["source"]] = row["target"]
    assert all(row["source_size"] == own[row["source"]] for row in got)
    # The same shares, found by sharing each excess anew.
    weights, expected = dict(zip([*"abcde", None], [3, 1, 2, 3, 1, 2])), {}
    while len(expected) < len(weights):
        rest = 1.5 * own.total() - sum(expected.values())
        level = rest / sum(weight for source, weight in weights.items() if source not in expected)
        above = {source: 2 * own[source] for source, weight in weights.items() if source not in expected and weight * level > 2 * own[source]}
        expected.update(above or {source: weight * level for source, weight in weights.items() if source not in expected})
    assert target == pytest.approx(expected)
    assert all(abs(taken[source] - target[source]) <= 20 for source in "abcde")
    again = source_mix.mix_sources(docs.repartition(7))
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert source_mix.mix_sources(nothing).count() == 0


def test_rounding_keeps_words_and_chances():
    sizes, chances = np.array([500, 400, 90, 30, 10, 5, 5, 1]), np.array([0.3, 0.5, 0.1, 0.9, 0.2, 0.6, 0.6, 0.5])
    mean = np.zeros(len(sizes))
    for seed in range(4000):
        settled = chances.copy()
        pending = source_mix.pivotal_rounding(sizes, settled, np.random.default_rng(seed))
        assert settled @ sizes == pytest.approx(chances @ sizes)
        assert all(chance in (0, 1) for i, chance in enumerate(settled) if i != pending)
        mean += settled / 4000
    assert mean == pytest.approx(chances, abs=0.04)
