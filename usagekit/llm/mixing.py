"""Language-model scores by logistic mixing of contexts.

The running text is predicted word by word, and each word bit by bit: common
words have a binary code, shorter for more frequent ones, and all others share
one code. For each bit, the frequency of words and three contexts (the word
before, the two words before, the last very common word before those) say how
often it was 1 there in the training texts. The answers are mixed as log-odds
with learned weights, chosen by how many of the contexts are known.

Words without a code of their own are told apart by frequency and, so that new
ones are covered, by spelling: the preceding letters of the word (one to six of
them) predict its next bit in the same way, corrected by how such predictions
turned out. Each distinct word is spelled once, whatever the number of texts it
stands in.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.llm.storage import id_remainder, saved, ship_package
from usagekit.sources.tables import read_table

ORDERS = (1, 2, 3, 4, 6)   # letters of context
TABLE_BITS = 20            # slots per order; bounds the model's size
GROUP_BYTES = 32 << 20     # of texts whose words are numbered together
PART_WORDS = 2048          # words between two updates of the weights
RATE = 0.5
BUCKETS = 33               # of log-odds from -8 to 8 in the correction
FOLDS, HELD_OUT = 7, 2

COMMON = 1 << 16           # words with a code of their own
VERY_COMMON = 512          # words that serve as context from further back
CONTEXTS = 3               # of preceding words
TOKENS_AT_ONCE = 10_000    # whose bits fit into the processor's cache

SLOTS = len(ORDERS) << TABLE_BITS
BLOCK = 1 << 16            # numbers of a summed array that are sent as one row


def _contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The letters of all words, each word ended by a blank; where words start; a hash per order and letter."""
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(letters == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(letters)) - np.repeat(starts, ends - starts + 1)
    value, hashes = np.zeros(len(letters), np.uint64), []
    for back in range(1, max(ORDERS) + 1):
        earlier = np.zeros(len(letters), np.uint64)
        earlier[back:] = letters[:-back]
        value = value * np.uint64(257) + np.where(place >= back, earlier + np.uint64(1), np.uint64(0))
        if back in ORDERS:
            hashes.append(value * np.uint64(0x9E3779B97F4A7C15))
    return letters, starts, hashes


def _bits(letters: np.ndarray, hashes: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the eight bits: its number, its value in every letter, and the slot of every order."""
    full = letters.astype(np.uint64) | np.uint64(256)
    for bit in range(8):
        before = (full >> np.uint64(8 - bit)) * np.uint64(0xD6E8FEB86659FD93)
        slots = np.stack([((h ^ before) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                          + (k << TABLE_BITS) for k, h in enumerate(hashes)])
        yield bit, letters >> (7 - bit) & 1, slots


def _odds(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.4)) / (rows - ones + np.float32(0.4)))


def _mix(odds: np.ndarray, known: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a 1 and the weight set used: one set per number of known contexts."""
    gate = known.sum(axis=0)
    chosen = weights.astype(np.float32)
    total = sum(one * np.take(chosen[:, k], gate) for k, one in enumerate(odds))
    return 1 / (1 + np.exp(-np.clip(total, -14, 14))), gate


def _bucket(p: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(np.log(p / (1 - p)), -8, 8) + 8) * (BUCKETS - 1) / 16).astype(np.int64)


class Speller:
    """Probability of spelling a word. ``ones`` and ``rows`` count the bits seen in each slot."""

    def __init__(self, ones: np.ndarray, rows: np.ndarray, weights: np.ndarray | None = None, hits: np.ndarray | None = None):
        self.ones, self.rows = ones, rows
        self.weights = np.full((8, len(ORDERS) + 1, len(ORDERS)), 0.3) if weights is None else weights
        self.hits = np.zeros((8, BUCKETS, 2)) if hits is None else hits

    def learn(self, words: list[bytes]) -> None:
        """Adjust weights and correction to training words, each judged by the counts of the others."""
        letters, _, hashes = _contexts(words)
        for bit, value, slots in _bits(letters, hashes):
            rows = np.maximum(self.rows[slots] - 1, 0)
            ones = np.clip(self.ones[slots] - value, 0, rows)
            odds = _odds(ones, rows)
            p, gate = _mix(odds, rows > 0, self.weights[bit])
            size = len(ORDERS) + 1
            each = np.maximum(np.bincount(gate, minlength=size), 100)
            for k in range(len(ORDERS)):
                self.weights[bit, :, k] += RATE * np.bincount(gate, (value - p) * odds[k], size) / each
            place = _bucket(p)
            self.hits[bit, :, 0] += np.bincount(place, value, BUCKETS)
            self.hits[bit, :, 1] += np.bincount(place, minlength=BUCKETS)

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability, its end included."""
        letters, starts, hashes = _contexts(words)
        total = np.zeros(len(letters))
        centre = np.linspace(-8, 8, BUCKETS)
        for bit, value, slots in _bits(letters, hashes):
            rows = self.rows[slots]
            p, _ = _mix(_odds(self.ones[slots], rows), rows > 0, self.weights[bit])
            seen = (self.hits[bit, :, 0] + 1 / (1 + np.exp(-centre))) / (self.hits[bit, :, 1] + 1)
            p = np.clip((p + seen.astype(np.float32)[_bucket(p)]) / 2, 1e-6, 1 - 1e-6)
            total += np.log(np.where(value, p, 1 - p))
        return np.add.reduceat(total, starts)


class WordCodes:
    """Binary codes of the common words, shorter for more frequent ones. The code after the last stands for all other words.

    ``weights`` are the frequencies of all codes. Every bit of a code belongs
    to a node: what is left to decide after the bits before it.
    """

    def __init__(self, weights: np.ndarray):
        size = len(weights)
        heap = [(w, k) for k, w in enumerate(weights.tolist())]
        heapq.heapify(heap)
        parent, side = np.full(2 * size - 1, -1), np.zeros(2 * size - 1, np.uint8)
        odds = np.zeros(size - 1)
        for node in range(size - 1):
            (zero, a), (one, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[a, b]], side[b], odds[node] = size + node, 1, np.log(one / zero)
            heapq.heappush(heap, (zero + one, size + node))
        code, at, steps = np.arange(size), np.arange(size), []
        while len(at):
            inner = parent[at] >= 0
            code, at = code[inner], at[inner]
            steps.append((code, parent[at] - size, side[at]))
            at = parent[at]
        codes, nodes, bits = map(np.concatenate, zip(*steps))
        order = np.argsort(codes, kind="stable")
        self.nodes, self.bits = nodes[order].astype(np.uint32), bits[order]
        self.lengths = np.bincount(codes, minlength=size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.odds = odds.astype(np.float32)


# By number of known contexts: for the frequency of words, then for each context.
FIRST_WEIGHTS = np.array([[1, 0, 0, 0], [0.5, 0.7, 0.7, 0.7], [0.3, 0.5, 0.5, 0.5], [0.2, 0.4, 0.4, 0.4]])


def _word_contexts(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """A hash per context and word. ``starts`` says where texts start: contexts don't reach beyond."""
    place = np.arange(len(codes), dtype=np.int32)
    first = np.repeat(starts.astype(np.int32), np.diff(starts, append=len(codes)))

    def word_at(where: np.ndarray) -> np.ndarray:
        return np.where(where >= first, codes[np.maximum(where, 0)] + 1, 0).astype(np.uint32)

    last = np.maximum.accumulate(np.where(codes < VERY_COMMON, place, -1))
    before, earlier = word_at(place - 1), word_at(place - 2)
    common = word_at(np.concatenate([[-1, -1], last[:-2]])[:len(codes)])
    return [before * np.uint32(0x9E3779B1), before * np.uint32(0x85EBCA77) ^ (earlier * np.uint32(0xC2B2AE3D) + np.uint32(1)),
            common * np.uint32(0x27D4EB2F) + np.uint32(2)]


def _word_bits(codes: np.ndarray, lengths: np.ndarray, tree: WordCodes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """The bits of texts with ``lengths`` words, some at a time.

    Gives where the bits of each word start, their nodes, their values, and their slots in the table of each context.
    """
    ends = np.cumsum(lengths)
    text = 0
    while text < len(lengths):
        low = ends[text] - lengths[text]
        after = max(text + 1, int(np.searchsorted(ends, low + TOKENS_AT_ONCE, "right")))
        some = codes[low:ends[after - 1]]
        hashes = _word_contexts(some, ends[text:after] - lengths[text:after] - low)
        for at in range(0, len(some), TOKENS_AT_ONCE):
            part = some[at:at + TOKENS_AT_ONCE]
            size = tree.lengths[part]
            heads = np.cumsum(size) - size
            place = np.repeat(tree.starts[part] - heads, size)
            place += np.arange(len(place))
            nodes = tree.nodes[place]
            mark = nodes * np.uint32(0x165667B1)
            slots = [((np.repeat(h[at:at + TOKENS_AT_ONCE], size) ^ mark) * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS)).astype(np.int64)
                     for h in hashes]
            yield heads, nodes, tree.bits[place], slots
        text = after


def _table_odds(seen: np.ndarray) -> np.ndarray:
    """Log-odds of each slot; ``seen`` counts its zeros and ones. Slots never seen have 0."""
    counts = seen.astype(np.float32) + np.float32(1)
    return np.log(counts[..., 1] / counts[..., 0])


def _answers(nodes: np.ndarray, slots: list[np.ndarray], tree: WordCodes, tables: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Log-odds by frequency and by each context, and how many contexts have an answer."""
    # Every slot is within its table; "clip" spares the check.
    odds = [tree.odds[nodes], *(table.take(slot, mode="clip") for table, slot in zip(tables, slots))]
    return odds, sum((one != 0).astype(np.int8) for one in odds[1:])


def _mixed(odds: list[np.ndarray], known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    chosen = weights.astype(np.float32)
    total = sum(one * weight for one, weight in zip(odds, chosen[CONTEXTS]))
    # Most bits have an answer from every context; only the others need weights of their own.
    few = np.flatnonzero(known < CONTEXTS)
    total[few] = sum(one[few] * chosen[known[few], k] for k, one in enumerate(odds))
    return np.clip(total, -14, 14, out=total)


def learn_contexts(groups: DataFrame, words: list[bytes], tree: WordCodes) -> tuple[Broadcast, np.ndarray]:
    """Log-odds of all contexts in the training texts of ``groups`` (see :func:`number_words`), and the weights to mix them with.

    The tables, of fixed size, come as a broadcast variable.
    """
    shared = groups.sparkSession.sparkContext.broadcast((words, tree))
    size = CONTEXTS + 1

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tree = shared.value
        code_of = {word: k for k, word in enumerate(words)}
        seen = np.zeros((CONTEXTS, 2 << TABLE_BITS), np.int64)
        slope, bend = np.zeros((size, size)), np.zeros((size, size, size))
        tables, done, looked = None, 0, 0
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch.column("lengths")[row].values.to_numpy()
                trained = batch.column("trained")[row].values.to_numpy(zero_copy_only=False)
                own = np.array([code_of.get(word, len(words)) for word in batch.column("words")[row].values.to_pylist()], np.int32)
                codes = own[_numbers(batch.column("codes")[row].as_py(), lengths)[np.repeat(trained, lengths)]]
                for heads, nodes, bits, slots in _word_bits(codes, lengths[trained], tree):
                    # Weights are learned from how well the texts before predict the next ones.
                    if done > 1.5 * looked:
                        tables, looked = _table_odds(seen.reshape(CONTEXTS, -1, 2)), done
                    if tables is not None:
                        odds, known = _answers(nodes, slots, tree, tables)
                        p = 1 / (1 + np.exp(-_mixed(odds, known, FIRST_WEIGHTS)))
                        for k in range(size):
                            at = np.flatnonzero(known == k)
                            each, chance = np.stack([one[at] for one in odds]), p[at]
                            slope[k] += each @ (bits[at] - chance)
                            bend[k] += (each * (chance * (1 - chance))) @ each.T
                    for k, slot in enumerate(slots):
                        np.add.at(seen[k], slot << 1 | bits, 1)
                    done += len(heads)
        yield from _pieces(seen, slope, bend)

    seen, slope, bend = _summed(groups.select("lengths", "trained", "codes", "words"), count_bits,
                                (CONTEXTS, 1 << TABLE_BITS, 2), (size, size), (size, size, size))
    weights = np.stack([w + np.linalg.solve(b + 100 * np.eye(size), s) for w, s, b in zip(FIRST_WEIGHTS, slope, bend)])
    return groups.sparkSession.sparkContext.broadcast((tree, _table_odds(seen))), weights


def score_words(codes: np.ndarray, lengths: np.ndarray, tree: WordCodes, tables: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log10 probability of each word's code after the words before it, in texts with ``lengths`` words."""
    found = []
    for heads, nodes, bits, slots in _word_bits(codes, lengths, tree):
        wrong = _mixed(*_answers(nodes, slots, tree, tables), weights) * (1 - 2 * bits.astype(np.float32))
        found.append(np.add.reduceat(np.log(1 + np.exp(wrong)), heads, dtype=float) / -np.log(10))
    return np.concatenate(found)


def _numbers(packed: bytes, lengths: np.ndarray) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * int(lengths.sum()), "zstd"), np.uint32)


def _pieces(*arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Arrays in pieces, for :func:`_summed`; those of zeros are left out."""
    for k, array in enumerate(arrays):
        flat = array.reshape(-1)
        for at in range(0, len(flat), BLOCK):
            piece = flat[at:at + BLOCK]
            if piece.any():
                packed = pa.compress(piece.astype(float).tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({"k": pa.array([k], pa.int32()), "at": [at], "n": [len(piece)], "cells": pa.array([packed], pa.binary())})


def _summed(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], *shapes: tuple[int, ...]) -> list[np.ndarray]:
    """The sums of the arrays that ``work`` makes of each partition. Their sizes don't grow with the rows."""

    def add(pieces: pa.Table) -> pa.Table:
        n = pieces.column("n")[0].as_py()
        total = np.zeros(n)
        for cells in pieces.column("cells"):
            total += np.frombuffer(pa.decompress(cells.as_py(), 8 * n, "zstd"))
        return pieces.slice(0, 1).set_column(3, "cells", pa.array([total.tobytes()], pa.binary()))

    schema = "k int, at bigint, n bigint, cells binary"
    # A task sends its arrays once, however much it has read.
    few = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    sums = [np.zeros(int(np.prod(shape))) for shape in shapes]
    for row in few.mapInArrow(work, schema).groupBy("k", "at").applyInArrow(add, schema).toLocalIterator():
        sums[row["k"]][row["at"]:row["at"] + row["n"]] = np.frombuffer(row["cells"])
    return [each.reshape(shape) for each, shape in zip(sums, shapes)]


def number_words(docs: DataFrame) -> DataFrame:
    """Texts as numbers of words, in groups of about GROUP_BYTES.

    ``docs`` has doc_id, text (binary) and trained. A row per group: its
    documents (doc_ids, trained, sizes in bytes, lengths in tokens), the
    distinct words with their count in the training texts, and the number of
    the word at each place. A text ends with the empty word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, group = TaskContext.get().partitionId(), 0
        rows, known, codes, size = [], defaultdict(count().__next__), [], 0

        def close():
            doc_ids, trained, sizes, lengths = zip(*rows)
            learned = np.concatenate([np.zeros(0, np.uint32), *(c for c, own in zip(codes, trained) if own)])
            arrays = {"doc_ids": (doc_ids, pa.int64()), "trained": (trained, pa.bool_()), "sizes": (sizes, pa.int64()),
                      "lengths": (lengths, pa.int64()), "words": (list(known), pa.binary()),
                      "counts": (np.bincount(learned, minlength=len(known)), pa.int64())}
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([(task << 32) + group], pa.int64()), "codes": pa.array([pa.compress(np.concatenate(codes).tobytes(), "zstd", asbytes=True)], pa.binary())}
                | {name: pa.array([values], pa.list_(kind)) for name, (values, kind) in arrays.items()})

        for batch in batches:
            for doc_id, text, trained in zip(batch.column("doc_id"), batch.column("text"), batch.column("trained")):
                data = text.as_py() or b""
                tokens = data.lower().split()
                tokens.append(b"")
                codes.append(np.fromiter(map(known.__getitem__, tokens), np.uint32, len(tokens)))
                rows.append((doc_id.as_py(), trained.as_py(), len(data), len(tokens)))
                size += len(data)
                if size >= GROUP_BYTES:
                    yield close()
                    group += 1
                    rows, known, codes, size = [], defaultdict(count().__next__), [], 0
        if rows:
            yield close()

    return docs.mapInArrow(run, "part bigint, codes binary, doc_ids array<bigint>, trained array<boolean>, sizes array<bigint>, "
                                "lengths array<bigint>, words array<binary>, counts array<bigint>")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PART_WORDS):
            yield batch.slice(at, PART_WORDS)


def learn_spelling(words: DataFrame) -> tuple[Broadcast, np.ndarray, np.ndarray]:
    """Fit the parts of a :class:`Speller` on the distinct training words (word), each counted once.

    The tables, of fixed size, come as a broadcast variable.
    """

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, rows = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        many = []
        for part in _parts(batches):
            many += part.column("word").to_pylist()
            if len(many) >= 25_000:
                add(many, ones, rows)
                many = []
        if many:
            add(many, ones, rows)
        yield from _pieces(ones, rows)

    def add(many, ones, rows):
        letters, _, hashes = _contexts(many)
        places = [[] for _ in ORDERS]
        for _, value, slots in _bits(letters, hashes):
            for k, slot in enumerate(slots):
                places[k].append((slot - (k << TABLE_BITS) << 1 | value).astype(np.int32))
        # Each count passes over the whole table of its order, so all eight bits are counted at once.
        for k, place in enumerate(places):
            own = slice(k << TABLE_BITS, k + 1 << TABLE_BITS)
            zero, one = np.bincount(np.concatenate(place), minlength=2 << TABLE_BITS).reshape(-1, 2).T
            rows[own] += zero + one
            ones[own] += one

    tables = np.stack(_summed(words, count_bits, (SLOTS,), (SLOTS,))).astype(np.float32)
    shared = words.sparkSession.sparkContext.broadcast(tables)

    def tune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = Speller(*shared.value), 0
        for part in _parts(batches):
            own.learn(part.column("word").to_pylist())
            n += part.num_rows
        if n:
            values = np.concatenate([own.weights.ravel() * n, own.hits.ravel(), [n]])
            yield pa.RecordBatch.from_pydict({"k": np.arange(len(values)), "v": values})

    # Each task learns its own weights; their mean, by number of words, is used.
    sums = words.mapInArrow(tune, "k bigint, v double").groupBy("k").agg(F.sum("v").alias("v")).orderBy("k").toPandas()["v"].to_numpy()
    start = Speller(*tables[:, :0])
    if not len(sums):
        return shared, start.weights, start.hits
    cut = start.weights.size
    return shared, (sums[:cut] / sums[-1]).reshape(start.weights.shape), sums[cut:-1].reshape(start.hits.shape)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those for which ``training`` is true.

    Returns doc_id, trained, n_tokens, n_known, train_tokens, base_score (the
    frequency model with one added to each count), score (log10 probability of
    the text) and bits_per_byte. A null text counts as empty: only its end is
    scored, and its bits_per_byte are null.
    """
    ship_package(docs.sparkSession)
    groups = saved(number_words(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                                            F.coalesce(training, F.lit(False)).alias("trained"))), "numbered")
    listed = groups.select("part", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w")).select(
        "part", "code", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    vocabulary = saved(listed.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary")
    learned = vocabulary.where("count > 0")
    facts = learned.agg(F.sum("count").alias("n"), F.count("*").alias("v"), F.count_if(F.col("count") == 1).alias("once")).first()
    n, v = facts["n"] or 0, facts["v"]
    common = learned.orderBy(F.desc("count"), "word").limit(COMMON).collect() or [{"word": b"", "count": 1}]
    words = [bytes(row["word"]) for row in common]
    frequent = [row["count"] for row in common]
    # The number of words seen once estimates how often a new word comes next.
    rare, new = max(n - sum(frequent), 0), max(facts["once"], 1)
    contexts, mixing = learn_contexts(groups, words, WordCodes(np.array([*frequent, rare + new], float)))
    shared, weights, hits = learn_spelling(learned.select("word"))
    coded = docs.sparkSession.sparkContext.broadcast(words)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, others = Speller(*shared.value, weights, hits), len(coded.value)
        code_of = {word: k for k, word in enumerate(coded.value)}
        for part in _parts(batches):
            texts, count = part.column("word").to_pylist(), part.column("count").to_numpy()
            code = np.array([code_of.get(word, others) for word in texts], np.int32)
            # A word without a code of its own is one of the rare ones or a new one.
            own = np.log10((count + new * np.exp(speller.spell(texts))) / (rare + new) + 1e-300)
            yield pa.RecordBatch.from_arrays([part.column("word"), part.column("count"), pa.array(code), pa.array(np.where(code < others, 0, own))],
                                             ["word", "count", "word_code", "own"])

    weighed = vocabulary.mapInArrow(weigh, "word binary, count bigint, word_code int, own double")
    values = listed.select("part", "code", "word").join(weighed, "word").select(F.col("part").alias("of"), "code", "count", "word_code", "own")

    def add_up(group: pa.Table, words: pa.Table) -> pa.Table:
        row = group.to_pylist()[0]
        order = np.argsort(words.column("code").to_numpy())
        count, code, own = (words.column(c).to_numpy()[order] for c in ("count", "word_code", "own"))
        lengths = np.array(row["lengths"])
        codes = _numbers(row["codes"], lengths)
        starts = np.cumsum(lengths) - lengths
        total = lambda each: np.add.reduceat(each[codes], starts)
        points = total(own) + np.add.reduceat(score_words(code[codes], lengths, *contexts.value, mixing), starts)
        size = np.array(row["sizes"], float)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "trained": pa.array(row["trained"], pa.bool_()),
            "n_tokens": pa.array(row["lengths"], pa.int64()), "n_known": total((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(starts), n, np.int64), "base_score": total(np.log10((count + 1) / (n + v + 1))), "score": points,
            "bits_per_byte": pa.array(-points / np.log10(2) / np.maximum(size, 1), mask=size == 0)})

    columns = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"
    texts = groups.select("part", "doc_ids", "trained", "sizes", "lengths", "codes")
    return texts.groupBy("part").cogroup(values.groupBy("of")).applyInArrow(add_up, columns)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learned from six sevenths of them."""
    held_out = id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT
    scored = score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", ~F.col("trained")).drop("trained")
