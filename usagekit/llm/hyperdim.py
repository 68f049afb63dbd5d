"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. Three letters in a row are
bound by multiplying their vectors, shifted by place; a text is the sum of its
bound triples, and a language the sum of its texts. A document gets the
language whose vector points most nearly the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.llm.storage import id_remainder, ship_package
from usagekit.sources.tables import read_table

DIMENSIONS = 1024
CLASSES = 128          # 0 is anything but a letter, 1-26 are a-z, other letters share the rest
PART_CHARS = 1 << 20   # of texts handled together
UNKNOWN = "und"
FOLDS = 5              # documents of fold 0 are never learned from


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class of each code point, and the letter vectors."""
    letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    codes = np.arange(0x110000)
    classes = np.where(letters, 27 + codes % (CLASSES - 27), 0)
    classes[97:123] = np.arange(1, 27)
    vectors = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
    return classes.astype(np.int32), vectors


def triple_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of letter triples (rows: texts) and the vectors of the triples that occur.

    Everything between two words counts as one blank, and so do both ends.
    """
    classes, vectors = _tables()
    grams, owner = [], []
    for k, text in enumerate(texts):
        found = classes[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        found = np.concatenate([[0], found, [0]])
        found = found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])]
        if len(found) > 2:
            grams.append((found[:-2] * CLASSES + found[1:-1]) * CLASSES + found[2:])
            owner.append(np.full(len(grams[-1]), k))
    if not grams:
        return np.zeros((len(texts), 0), np.float32), np.zeros((0, DIMENSIONS), np.float32)
    gram = np.concatenate(grams)
    used = np.flatnonzero(np.bincount(gram, minlength=CLASSES ** 3))
    place = np.zeros(CLASSES ** 3, np.int64)
    place[used] = np.arange(len(used))
    counts = np.bincount(np.concatenate(owner) * len(used) + place[gram], minlength=len(texts) * len(used))
    a, b, c = used // CLASSES ** 2, used // CLASSES % CLASSES, used % CLASSES
    bound = np.roll(vectors, 2, axis=1)[a] * np.roll(vectors, 1, axis=1)[b] * vectors[c]
    return counts.reshape(len(texts), -1).astype(np.float32), bound.astype(np.float32)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about PART_CHARS characters, one row at least."""
    start, size = 0, 0
    for row, text in enumerate(batch.column("text")):
        if size and size + len(text.as_py() or "") > PART_CHARS or row - start >= 200:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += len(text.as_py() or "")
    if batch.num_rows:
        yield batch.slice(start)


def language_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Unit vectors of the languages in ``docs`` (text, lang), each text counting the same.

    Rows without a language or without letters teach nothing. The result is
    one vector per language, whatever the number of documents.
    """
    ship_package(docs.sparkSession)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in _parts(batch):
                counts, bound = triple_counts(part.column("text").to_pylist())
                share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs):
                    total[lang] = total.get(lang, 0) + share[langs == lang].sum(axis=0) @ bound
        for lang, vector in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "k": np.arange(DIMENSIONS), "v": vector.astype(float)})

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    sums = known.mapInArrow(bundle, "lang string, k bigint, v double").groupBy("lang", "k").agg(F.sum("v").alias("v"))
    table = sums.toPandas().pivot(index="lang", columns="k", values="v").sort_index()
    if table.empty:
        return [], np.zeros((0, DIMENSIONS))
    vectors = table.to_numpy()
    length = np.linalg.norm(vectors, axis=1)
    return list(table.index[length > 0]), vectors[length > 0] / length[length > 0, None]


def identify_language(docs: DataFrame, langs: list[str], profiles: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (cosine, from 0 to 1) of each row of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when no language is known. Ties go to the first language in
    alphabetical order.
    """
    ship_package(docs.sparkSession)
    names = np.array([*langs, UNKNOWN], object)
    profiles = profiles.astype(np.float32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                counts, bound = triple_counts(part.column("text").to_pylist())
                texts = counts @ bound
                length = np.linalg.norm(texts, axis=1)
                cosine = texts @ profiles.T / np.maximum(length, 1e-9)[:, None]
                known = (counts.sum(axis=1) > 0) & bool(langs)
                best = np.where(known, cosine.argmax(axis=1) if langs else 0, len(langs))
                score = np.where(known, np.clip(cosine.max(axis=1, initial=0), 0, 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score.astype(float))],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compare, f"doc_id {kind}, lang_pred string, score double")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), FOLDS) == 0
    found = identify_language(docs, *language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
