"""Corpus operators against brute force and round trips, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagekit.llm import bpe, fourier, hyperdim, mixing, postings, risk, rollups, simhash, warc, wavelet
from usagekit.llm.storage import work_path

# Made-up texts with the odd cases: null, empty, blank, copies, no letters, mixed scripts, one very long word.
TEXTS = [None, "", " \n\t", "One two three four five", "One two three four five", "one TWO three four six", "12 34 !!",
         "Çà et là, l'été 漢字 x<|endoftext|>y", "ab" * 9000, "It's fine.\nIt's fine.\n" * 40]
DOCS = "doc_id long, text string, lang string, source string, row string, score double"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 2 else None, "web", "r", 0.1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "One two three four five", "en", None, "r", 0.1), (3, TEXTS[3], "en", "web", "r", 0.1)], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (3, 1), (3, 1), (4, None), (None, 1)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


def test_transducer_equals_library(library):
    encoder, decoder = bpe.Encoder(bpe.tokenizer_text()), bpe.Decoder(bpe.tokenizer_text())
    pick = random.Random(3)
    texts = [t or "" for t in TEXTS] + ["".join(pick.choice("aabtheinoéß',. \x1c\n") for _ in range(pick.randint(0, 3000))) for _ in range(60)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert decoder.decode(ids, part=3) == library.decode(ids, skip_special_tokens=False)


def test_encoder_keeps_a_bounded_number_of_words(library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 40)
    encoder = bpe.Encoder(bpe.tokenizer_text())
    text = " ".join(f"the, word{chr(97 + n % 26)}{chr(97 + n // 26)}. {n}!" for n in range(300))
    assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids
    for known in (encoder.chunks, encoder.words, encoder.pieces):
        assert 0 < len(known) + len(known.earlier) <= 40
    assert "the," in encoder.chunks or "the," in encoder.chunks.earlier


def test_batch_encoder_equals_the_library():
    library = Tokenizer.from_str(bpe.tokenizer_text())
    library.no_truncation()
    library.no_padding()
    encoder = wavelet.ChunkEncoder(bpe.tokenizer_text())
    # Made up for the test: special tokens in both cases, contractions, separators and decomposed letters.
    many = ["", None, "<|endoftext|>Hi", "don't it's a.b, \u00c9. \u00d1\u00c3! \u00df", "a\x1cb\x85c e\u0301 \u0130stanbul",
            "  ", "12,5 x,, y,.", " .", ",x", None]
    for texts in (many, [*many, "<|ENDOFTEXT|> Again, again"], [None], ["word " * 50_000, "word"]):
        batch = pa.record_batch({"text": pa.array([t and t.encode() for t in texts], pa.binary())})
        found = list(encoder.encode(batch))
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [n for _, _, sizes in found for n in sizes.tolist()] == [len(e) for e in expected]
        assert [i for _, ids, _ in found for i in ids.tolist()] == [i for e in expected for i in e]


def test_wavelet_matrix_queries():
    ids = np.random.default_rng(5).integers(0, 300, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids, 9).to_bytes())
    assert (matrix.decode() == ids).all()
    assert [matrix.access(k) for k in range(0, 3000, 97)] == ids[::97].tolist()
    assert matrix.count(7, 100, 2500) == (ids[100:2500] == 7).sum()
    assert list(matrix.locate(7, 100, 2500)) == [k for k in range(100, 2500) if ids[k] == 7]


def test_shards_round_trip(spark, docs, library):
    path = work_path(spark, "shards")
    wavelet.write_shards(docs, path, bpe.tokenizer_text(), shard_tokens=50)
    rows = wavelet.with_starts(wavelet.read_shards(spark, path), spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, 10)]
    texts = dict(enumerate(TEXTS)) | {None: TEXTS[3]}
    start = 0
    for row in rows:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_archive_rejects_magic_inside_payloads(spark):
    inner = "WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    pages = [(k, None if k % 9 == 0 else "http://a b", None if k == 7 else inner * (k % 4) + "z" * (k * 31 % 700)) for k in range(1, 150)]
    path = work_path(spark, "archives")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.read_archives(spark, path, range_bytes=600).collect()
    bodies = sorted(bytes(r.payload) for r in rows if r.headers["warc-type"] == "response")
    assert len(rows) == len(pages) and bodies == sorted({(p[2] or "").encode() for p in pages})


@pytest.mark.parametrize("range_bytes", [50_000, warc.RANGE_BYTES])
def test_archive_keeps_pages_behind_a_very_long_url(spark, range_bytes):
    pages = [(k, "http://a/" + "b" * (300_000 if k == 3 else k), f"page {k}") for k in range(8)]
    path = work_path(spark, "archives")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    rows = warc.read_archives(spark, path, range_bytes).collect()
    assert sorted((r.headers["warc-target-uri"], bytes(r.payload).decode()) for r in rows) == sorted(p[1:] for p in pages)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("paired", [1, 64])
def test_linked_fingerprints(spark, max_bits, paired):
    pick = random.Random(7)
    values = {pick.getrandbits(64) for _ in range(20)}
    while len(values) < 200:
        values.add(pick.choice(sorted(values)) ^ 1 << pick.randrange(64))
    signed = sorted(v - (v >> 63 << 64) for v in values)
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits, paired=paired)
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    expected = {v: v for v in signed}
    for _ in signed:
        new = {a: min(expected[b] for b in signed if ((a ^ b) & 2**64 - 1).bit_count() <= max_bits) for a in signed}
        if new == expected:
            break
        expected = new
    assert {v: roots.get(v, v) for v in signed} == expected


def test_near_duplicates_keep_one_row_of_each_group(docs):
    rows = simhash.near_duplicates(docs, ["doc_id", "row"]).collect()
    assert len(rows) == docs.count()
    groups = {r.component_id for r in rows}
    assert sum(r.first_of_group for r in rows) == len(groups)
    assert {r.component_id for r in rows if r.doc_id in (None, 3, 4)} == {3}


def test_phrases_and_proximity(spark, docs):
    items = spark.createDataFrame([("a", "TWO, three four"), ("b", None), ("c", "never said"), ("d", "five one")], "item_id string, text string")
    found = {(r.doc_id, r.row): r for r in postings.contamination(docs, items, ["doc_id"]).withColumn("row", F.lit(0)).collect()}
    assert (found[5, 0].n_hit, found[5, 0].n_items, found[5, 0].n_words) == (3, 1, 5)
    assert not found[0, 0].contaminated and found[0, 0].n_words == 0
    terms = postings.phrase_terms(items)
    index = postings.build_index(docs, terms, ["doc_id"])
    near = {(r.item_id) for r in postings.proximity_matches(index, terms, span=5).collect()}
    assert near == {"a", "d"}


def test_exact_binomial_tail(spark):
    from math import comb
    cases = [(0, 600), (3, 1000), (7, 2000)]
    rows = spark.createDataFrame(cases, "k long, n long").select(risk.binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for (k, n), row in zip(cases, rows):
        assert row.p == pytest.approx(sum(comb(n, i) * 0.01**i * 0.99**(n - i) for i in range(k + 1)), rel=1e-6)


def test_cutoffs_are_proven_for_small_strata(spark):
    # Made-up measures: good documents with none of the faults, and their number by language; "xx" has no labels.
    sizes = {"en": 120, "de": 60, "fr": 50, "xx": 0}
    rows = [(lang, *[0.0] * len(risk.RULES)) for lang, n in sizes.items() for _ in range(n)] + [("xx", *[0.0] * len(risk.RULES))]
    measured = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], ["doc_id", "lang", *risk.RULES])
    labels = measured.where("lang != 'xx'").select("doc_id", F.lit(1).alias("quality"))
    strictest = {f"max_{rule}": cuts[-1] for rule, cuts in risk.RULES.items()}
    cutoffs = {r.stratum: r.asDict() for r in risk.safe_cutoffs(measured, labels).collect()}
    assert cutoffs == {lang: {"stratum": lang} | strictest for lang in sizes}
    few = labels.where("doc_id < 40")
    assert risk.safe_cutoffs(measured, few).count() == 0
    # Of the two small languages together, too many good documents have symbols: the ladder ends before that cutoff.
    odd = measured.withColumn("symbols", F.when(F.col("lang") == "de", 0.6).otherwise(0.0))
    cutoffs = {r.stratum: r.max_symbols for r in risk.safe_cutoffs(odd, labels).collect()}
    assert cutoffs == {"en": 0.1, "de": 0.75, "fr": 0.75, "xx": 0.75}


def test_rules_count_repeated_words(spark, docs, labels):
    rows = {r.doc_id: r for r in risk.judge(docs, labels, ["doc_id"]).collect()}
    assert (rows[9].n_words, rows[9].n_repeat_words, rows[9].n_dup_lines) == (160, 160, 79)
    assert rows[3].n_repeat_words == 0 and rows[0].n_words == 0 and not rows[9].kept


def test_languages_and_quality_handle_odd_rows(docs, labels):
    found = {r.doc_id: r for r in hyperdim.identify_language(docs, *hyperdim.language_profiles(docs)).collect()}
    assert found[0].lang_pred == found[6].lang_pred == "und" and found[3].lang_pred == "en"
    scores = [r.score for r in fourier.score_documents(docs, labels, ["doc_id"]).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in fourier.score_documents(docs, labels.limit(0), ["doc_id"]).collect()} == {0.5}


def test_likelihood_base_score(docs):
    rows = mixing.score_documents(docs, F.col("doc_id") != 5).collect()
    assert len(rows) == docs.count() and all(r.score < 0 for r in rows)
    empty = next(r for r in rows if r.doc_id == 0)
    assert (empty.n_tokens, empty.n_known, empty.bits_per_byte) == (1, 1, None)


def test_likelihood_depends_on_word_order(spark):
    # Made-up sentences, always in the same order; the last text has the words of the one before it in another order.
    pick = random.Random(5)
    rows = [(k, " ".join(pick.choice(["the cat sat on a mat", "my dog ran to our house"]) for _ in range(20))) for k in range(60)]
    ordered = rows[0][1].split()
    rows += [(60, " ".join(ordered)), (61, " ".join(pick.sample(ordered, len(ordered))))]
    found = {r.doc_id: r for r in mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 60).collect()}
    assert found[60].base_score == pytest.approx(found[61].base_score)
    assert found[60].score > found[61].score / 2 and found[60].score > found[60].base_score / 2


def test_word_probabilities_add_up_to_one():
    tree = mixing.WordCodes(np.array([50.0, 20, 9, 4, 3, 1]))
    tables = np.random.default_rng(1).normal(size=(mixing.CONTEXTS, 1 << mixing.TABLE_BITS)).astype(np.float32)
    texts = np.array([(2, 0, word) for word in range(6)])
    scores = mixing.score_words(texts.ravel(), np.full(6, 3), tree, tables, mixing.FIRST_WEIGHTS)
    assert (10 ** scores[2::3]).sum() == pytest.approx(1, abs=1e-4)


def test_rollups_count_each_batch_once(spark, docs):
    counts = rollups.count_tokens(docs, bpe.tokenizer_text(), "v1")
    store = work_path(spark, "rollups")
    assert rollups.totals(spark, store).count() == 0
    assert rollups.commit_batch(spark, store, "a", rollups.inserted(counts))
    assert not rollups.commit_batch(spark, store, "a", rollups.inserted(counts))
    rollups.commit_batch(spark, store, "b", rollups.deleted(counts.where("lang is null")))
    expected = {(r.source, r.lang): r.n for r in counts.where("lang is not null").groupBy("source", "lang").agg(F.sum("n_tokens").alias("n")).collect()}
    assert {(r.source, r.lang): r.n_tokens for r in rollups.totals(spark, store).collect()} == expected
