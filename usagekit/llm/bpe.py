"""Byte-pair encoding as a bounded-lookahead transducer, and its streaming decoder.

A merge can only be undone by text to its right through a chain of merges of
falling rank. The longest such chain bounds how many symbols ahead can still
change a token, so a word of any length is encoded with a small buffer: tokens
that end further than the bound before the end of the buffer are final.

Text normalisation and word splitting follow the tokenizer's own file.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagekit.llm.storage import ship_package
from usagekit.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Per Python worker, which keeps them for its next tasks. They only save work, and never limit what is encoded.
CACHED_WORDS = 100_000
# Letters that normalisation keeps, then punctuation.
PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")
SEPARATORS = re.compile("[\x1c-\x1f]")
LONG_WORD = 60          # characters; longer words are not worth keeping


# Byte-level tokenizers name bytes that do not print by characters from 256 on, in order.
BYTE_NAMES = {b: chr(256 + n) for n, b in enumerate([*range(33), *range(127, 161), 173])}


def byte_names(text: str) -> str:
    """The UTF-8 bytes of a text as the characters that byte-level tokenizers use for them."""
    return text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(BYTE_NAMES)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer's JSON; ``path`` defaults to the word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class MergeTransducer:
    """Turns the symbols of one word into token ids with a buffer of fixed size."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        cut = len(suffix)
        size = {}
        reach, spine, ahead = {}, {}, 0
        for rank, (left, right) in enumerate(merges):
            merged = vocab[left + right]
            a, b = vocab[left], vocab[right]
            self.rank.setdefault((a, b), rank)
            self.merged.append(merged)
            for token, name in ((a, left), (b, right)):
                size.setdefault(token, len(name) - (cut if cut and name.endswith(suffix) else 0))
            # What lies behind the right part can take it (or a token it was made
            # from) away by an earlier merge, which can itself be prevented so.
            behind = max(reach.get(b, 0), spine.get(b, 0))
            spine.setdefault(merged, behind)
            reach[a] = max(reach.get(a, 0), size[b] + behind)
            ahead = max(ahead, size[b] + behind)
        self.lookahead = max(1, ahead)
        self.window = 4 * self.lookahead + 64

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges by rank, leftmost first, until none fits."""
        get, none = self.rank.get, len(self.merged)
        symbols, merged = list(symbols), self.merged
        ranks = list(map(get, zip(symbols, symbols[1:]), repeat(none)))
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            symbols[at] = token = merged[best]
            del symbols[at + 1], ranks[at]
            if at:
                ranks[at - 1] = get((symbols[at - 1], token), none)
            if at < len(ranks):
                ranks[at] = get((token, symbols[at + 1]), none)
        return symbols

    def stream(self, symbols: Iterable[int], length: dict[int, int]) -> Iterator[int]:
        """Emit tokens as soon as no further symbol can change them.

        ``length`` gives the number of symbols in each token.
        """
        buffer: list[int] = []
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) >= self.window:
                done, stable = 0, len(buffer) - self.lookahead
                for token in self.merge(buffer):
                    if done + length[token] > stable:
                        break
                    yield token
                    done += length[token]
                buffer = buffer[done:]
        yield from self.merge(buffer)


class KnownChunks(dict):
    """Packed ids of the pieces of text met so far, worked out by ``encode`` when missing."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.earlier = encode, {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.earlier.pop(chunk, None)
        if ids is None:
            ids = self.encode(chunk)
        if len(chunk) <= LONG_WORD:
            # Pieces that come again while the next ones gather are kept, the others dropped.
            if len(self) >= CACHED_WORDS // 2:
                self.earlier = dict(self)
                self.clear()
            self[chunk] = ids
        return ids


class Encoder:
    """Whole texts to token ids, as the tokenizer's file defines them."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("byte_fallback"):
            raise ValueError("only plain byte-pair tokenizers are supported")
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.transducer = MergeTransducer(self.vocab, merges, self.suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.length = {i: len(t) - (len(self.suffix) if self.suffix and t.endswith(self.suffix) else 0)
                       for t, i in self.vocab.items()}
        # Splitting at white space first changes nothing when the file drops white space anyway.
        self.by_chunk = not any(self.splitter.pre_tokenize_str(self._normal(c)) for c in (" ", "\n"))
        self.words = KnownChunks(self._word)
        self.pieces = KnownChunks(self._piece)
        # Whether case is dropped and punctuation stands alone, so that all forms of a word share its ids.
        self.by_word = self.by_chunk and all(
            self._piece(f"{word}é,".capitalize()) == self._word(byte_names(f"{word}é")) + self._piece(",") for word in ("the", "ça"))
        self.chunks = KnownChunks(self._chunk)

    def _normal(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def _word(self, word: str) -> bytes:
        ends = [*word[:-1], word[-1] + self.suffix]
        symbols = [self.vocab[c] for c in ends if c in self.vocab]
        if len(symbols) <= self.transducer.window:
            return array("i", self.transducer.merge(symbols)).tobytes()
        return array("i", self.transducer.stream(symbols, self.length)).tobytes()

    def _piece(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        return b"".join([self.words[word] for word, _ in self.splitter.pre_tokenize_str(self._normal(text))])

    def _chunk(self, text: str) -> bytes:
        if self.by_word and len(text) <= LONG_WORD and (plain := PLAIN.fullmatch(text)):
            return self.words[byte_names(plain[1].lower())] + (self.pieces[plain[2]] if plain[2] else b"")
        if not self.special_pattern or not self.special_pattern.search(text):
            return self._piece(text)
        parts = self.special_pattern.split(text)
        return b"".join([array("i", [self.special[p]]).tobytes() if p in self.special else self._piece(p) for p in parts if p])

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def packed(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit integers; a null text has none."""
        if not text:
            return b""
        # Four control characters separate words for Python only.
        if not self.by_chunk or SEPARATORS.search(text):
            return self._chunk(text)
        return b"".join(map(self.chunks.__getitem__, text.split()))

    def encode_all(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text."""
        packed = [self.packed(text) for text in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


class Decoder:
    """Token ids back to text, piece by piece.

    Files with a byte-level decoder give the original bytes; a character cut
    between two tokens is held back until its last byte is there. Files
    without a decoder give the tokens' names separated by spaces.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        kind = (spec.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"decoder {kind} is not supported")
        self.between = b"" if kind else b" "
        if kind:
            byte_of = {BYTE_NAMES.get(b, chr(b)): b for b in range(256)}
            self.pieces = {i: bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode()
                           for i, t in names.items()}
        else:
            self.pieces = {i: t.encode() for i, t in names.items()}

    def stream(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text for each part of the ids; the last part ends the text."""
        state, first = codecs.getincrementaldecoder("utf-8")("replace"), True
        for part in ids:
            if len(part):
                data = self.between.join(map(self.pieces.__getitem__, part))
                yield state.decode(data if first else self.between + data)
                first = False
        yield state.decode(b"", True)

    def decode(self, ids: list[int], part: int = 65_536) -> str:
        return "".join(self.stream(ids[at:at + part] for at in range(0, len(ids), part)))

    def digest(self, ids: np.ndarray, part: int = 65_536) -> str:
        """SHA-256 of the decoded text in UTF-8, which is never held whole."""
        digest = hashlib.sha256()
        for text in self.stream(ids[at:at + part].tolist() for at in range(0, len(ids), part)):
            digest.update(text.encode())
        return digest.hexdigest()


@lru_cache(2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(2)
def _decoder(definition: str) -> Decoder:
    return Decoder(definition)


def encode_documents(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids",
                     digest: str = "decoded_sha256") -> DataFrame:
    """Add the token ids of ``text`` as an array column and drop the text itself.

    The ids are decoded again, and ``digest`` is the SHA-256 of what they give.
    A null or empty text gets an empty array. Columns already named ``ids`` or
    ``digest`` are replaced. Rows are independent: copies and ties keep their
    own row.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, ids, digest)]
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField(ids, T.ArrayType(T.IntegerType(), False)), T.StructField(digest, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(definition), _decoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                tokens = encoder.encode_all(part.column(text).to_pylist())
                decoded = pa.array([decoder.digest(row.values.to_numpy()) for row in tokens], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), tokens, decoded], [*kept, ids, digest])

    return docs.mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    One row per document row; a null text counts as empty.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip_digests(docs, tokenizer_text())


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    encoded = encode_documents(docs.select("doc_id", "text"), definition)
    as_text = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(as_text.cast("binary"), 256).alias("ids_sha256"), "decoded_sha256")
