"""Repeated passages against a direct search for every window."""

import re

from usagekit.llm.repeats import without_repeats

WORDS = re.compile("[^\x20\x09-\x0d]+")


def direct(rows, window):
    """doc_id, words, words removed and kept text of (doc_id, text) rows."""
    texts = [(float("inf") if doc is None else doc, doc, WORDS.findall(text or "")) for doc, text in rows]
    first = {}
    for order, _, words in texts:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, order), order)
    out = []
    for order, doc, words in texts:
        gone = {k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < order for k in range(at, at + window)}
        out.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


def cut(spark, rows, window):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = without_repeats(docs, ["doc_id"], window)
    return sorted((tuple(r) for r in found.select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=repr)


def numbered(start, end, step=1):
    """An invented text of different words."""
    return " ".join(f"w{k}" for k in range(start, end, step))


def test_shared_passages_are_cut_from_later_documents(spark):
    rows = [
        (5, f"{numbered(0, 40)} head {numbered(100, 160)}"),
        (2, f"other {numbered(100, 130)} end"),
        (9, f"{numbered(110, 160)} {numbered(0, 40)}\t{numbered(0, 40)}"),
        (3, numbered(100, 111)), (4, numbered(101, 113)), (11, numbered(99, 131)),
        (7, "a " * 90), (8, "a " * 45 + "b"), (6, "a b " * 30), (12, "b a " * 40),
        (20, numbered(200, 230)), (20, numbered(200, 230)), (None, numbered(205, 225)), (None, numbered(500, 520)), (None, numbered(500, 520)),
        (30, None), (31, ""), (32, " \n "), (33, "Été d'été là " * 9), (34, "Été d'été là " * 8), (35, "x\x1fy z " * 9), (36, "x\x1fy z " * 9),
    ]
    for window in (12, 5):
        assert cut(spark, rows, window) == direct(rows, window)


def test_columns_of_the_input_are_kept(spark):
    docs = spark.createDataFrame([(1, numbered(0, 60), 7, "m"), (2, numbered(0, 60), 8, "n")], "doc_id long, text string, doc int, mark string")
    rows = without_repeats(docs, docs.columns).orderBy("doc_id").collect()
    assert [(r.doc, r.mark, r.n_removed, r.text == numbered(0, 60)) for r in rows] == [(7, "m", 0, True), (8, "n", 60, True)]


def test_an_empty_table_gives_no_rows(spark):
    assert cut(spark, [], 50) == []
