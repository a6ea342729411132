"""Landed extracts hold the delivered lines unchanged, once each and in order. All lines are made up for the test."""

from __future__ import annotations

from collections import defaultdict

from martforge.sources.landing import land_extracts, landed_files

FILES = {
    ("r1", "user_order_log.csv"): [",id,item_name", '0,1,"Mug, ""XL"""', "1,2,", *(f"{n},{n},Tea" for n in range(2, 300))],
    ("r1", "user_activity_log.csv"): ["id,action_id"],
    ("r1", "customer_research.csv"): ["date_id,geo_id", "20210501, 3"],
    ("r2", "user_order_log.csv"): ["id,item_name", "7,Чай"],
}


def test_landing_twice_leaves_one_latest_copy(spark, tmp_path):
    rows = [(*key, no, line) for key, lines in FILES.items() for no, line in enumerate(lines)]
    rows += [row for row in rows if row[0] == "r1"]  # delivered twice
    lines = spark.createDataFrame(rows, "report_id string, file_name string, line_no int, line string").repartition(5)
    expected = {(report, name, "ok" if (report, name) in FILES else "failed", max(len(FILES.get((report, name), [])) - 1, 0))
                for report in ("r1", "r2") for name in ("user_order_log.csv", "user_activity_log.csv", "customer_research.csv")}
    for _ in range(2):
        assert sorted(map(tuple, land_extracts(lines, str(tmp_path)).collect())) == sorted(expected)
    landed = defaultdict(list)
    for row in landed_files(spark, str(tmp_path)).collect():
        landed[row["report_id"], row["file_name"]].append(row["path"].removeprefix("file:"))
    assert {key: len(paths) for key, paths in landed.items()} == dict.fromkeys(FILES, 1)
    for key, (path,) in landed.items():
        with open("/" + path.lstrip("/"), encoding="utf-8") as file:
            assert file.read().splitlines() == FILES[key]
