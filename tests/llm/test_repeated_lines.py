"""Lines shared by many documents, against a plain scan. All texts are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

from delaylens.llm.repeated_lines import repeated_line_bitmaps, without_repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows: list[tuple], shortest: int, at_least: int) -> list[tuple]:
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    number = lambda doc: -1 if doc is None else doc
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number(doc))
    goes = lambda doc, k: len(k) >= shortest and len(holders[k]) >= at_least and max(holders[k]) != number(doc)
    out = []
    for doc, text, other in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if not goes(doc, key(line))]
        out.append((doc, None if text is None else "\n".join(left), other, len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


def test_lines_match_a_plain_scan(spark):
    dice = random.Random(4)
    shared = [f"Shared line number {k}" + "é" * (k % 3) for k in range(40)] + ["short", "ééééééééééééééééééé", "éÉééééééééééééééééééé"]
    rows = []
    for doc in range(400):
        lines = [dice.choice(shared) if dice.random() < 0.5 else f"only in document {doc}, {dice.random()}" for _ in range(dice.randrange(12))]
        lines = [f" {line.upper()}\t\r" if dice.random() < 0.2 and line.isascii() else line for line in lines]
        rows.append((doc, "\n".join([*lines, "this line stands in every document"]), "x"))
    rows += [(None, rows[3][1], "x"), (None, rows[4][1], None), rows[5], (7, "another text\n" + shared[0], "y"), (500, None, "x"), (501, "", "x"), (502, "\n\n", "x")]
    rows += [(503, "\n".join(["a line repeated in one document"] * 5), "x"), (504, "word " * 200_000 + "\n" + shared[1] + "\n" + "x\n" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_lines string")
    plain = [(doc, text, n, dropped) for doc, text, _, n, dropped in _plain(rows, 20, 3)]
    got = without_repeated_lines(docs.repartition(7))
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain


def test_tables_without_repeated_lines(spark):
    docs = spark.createDataFrame([(1, "a line that stands alone\nb"), (2, None)], "doc_id long, text string")
    assert repeated_line_bitmaps(docs).count() == 0
    assert {tuple(r) for r in without_repeated_lines(docs).collect()} == {(1, "a line that stands alone\nb", 2, 0), (2, None, 1, 0)}
    assert without_repeated_lines(docs.limit(0)).count() == 0
