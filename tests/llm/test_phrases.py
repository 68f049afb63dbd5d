"""Collocations against plain counting of every phrase."""

import re
from collections import Counter

from usagekit.llm.phrases import collocations

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(rows, support, top):
    """(lang, rank, phrase, a, l, r, n, score) of (text, lang) rows."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[at:at + size])] += 1
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= support and len(p) > 1}
        absorbed = set()
        for longer, a in often.items():
            for size in range(2, len(longer)):
                for at in range(len(longer) - size + 1):
                    inner = longer[at:at + size]
                    if 100 * a >= 80 * count[inner]:
                        absorbed.add(inner)
        rows = []
        for phrase, a in often.items():
            if phrase not in absorbed:
                cuts = [(2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_scores_cuts_and_ranks_equal_direct_counts(spark):
    # Invented sentences.
    rows = ([("New York is big. New  York\tis small, is it? New York", "en"), ("the cat: the cat! the dog\rthe cat sat", "en")] * 7
            + [("Été à Paris, été à Paris; ÉTÉ à Paris a a a a a", "fr"), (None, "fr"), ("", None), ("a b c d e a b c d", None)] * 5
            + [(" x y\x1fz  x y\x1fz", ""), ("solo", "xx"), ("a b c d " * 40, "long")])
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for support, parts, top in ((3, 10, 2000), (8, 3, 4), (1, 16, 50)):
        found = collocations(docs, support, parts, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        assert sorted(map(tuple, found.collect())) == direct(rows, support, top)


def test_an_empty_table_gives_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
