"""A few documents followed through every stage of the corpus pipeline. All texts and labels are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

RANDOM = random.Random(11)
WORDS = [f"w{i}" for i in range(2000)]


def sentence(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def test_documents_pass_or_leave_at_their_stage(spark, tmp_path):
    rows = [(i, f"{sentence(20)} {'grobblenit' if i % 2 else 'greetings'} {sentence(10)}", "en", "s") for i in range(200)]
    own, paragraph, item = sentence(60), sentence(50), sentence(30)
    near = own.split()
    near[30] = "other"
    rows += [(1000, own, "en", "s"), (1001, " ".join(["start", *near]), "en", "s"), (1002, f"{sentence(40)}\n{paragraph}", "en", "s"),
             (1003, f"{sentence(45)}\n{paragraph}", "en", "s"), (1004, f"{sentence(9)} {item}", "en", "s"), (1005, None, None, None)]
    docs = [(i, text, lang, source, len(text or "")) for i, text, lang, source in rows]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, 1, i % 2) for i in range(200)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    left, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = left.columns
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, left, str(tmp_path)).write.parquet(path)
        left = spark.read.parquet(path)
        kept[name] = {row["doc_id"]: row for row in left.collect()}
        assert name == "best-fit packing" or left.columns == columns
    toxic, lines, groups, clean, packed = (kept[name] for name, _ in corpus_pipeline.STAGES)
    assert set(toxic) == {*range(0, 200, 2), *range(1000, 1006)}
    assert paragraph in lines[1002]["text"] and paragraph not in lines[1003]["text"]
    assert lines[1003]["n_chars"] == len(lines[1003]["text"])
    assert set(lines) - set(groups) == {1001}
    assert set(groups) - set(clean) == {1004}
    assert set(packed) == set(clean)
