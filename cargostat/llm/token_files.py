"""Token-id files: documents as token ids, coded by a static range asymmetric numeral system (rANS) in blocks.

One row of the Parquet dataset is a segment: whole documents in doc_id order, one frequency table for
all its blocks, and for each block the coder's states (a checkpoint from which it decodes alone), its
words and a checksum of its ids.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargostat.llm.frames import read
from cargostat.sources.sinks import fresh_folder

END_ID = 2
SEGMENT_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 18
LANES = 1024
PRECISION = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_P = np.uint64(PRECISION)

SEGMENT = ("first_id long, doc_ids binary, lengths binary, n_tokens long, symbols binary, counts binary, "
           "blocks array<struct<n: int, states: binary, words: binary, crc32: long>>")


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their shares of 2^20, none below 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    spare = (1 << PRECISION) - len(symbols)
    if spare < 0:
        raise ValueError(f"a segment holds more than {1 << PRECISION} distinct ids")
    shares = 1 + counts * spare // counts.sum()
    shares[counts.argmax()] += (1 << PRECISION) - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode(ranks: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States and words of a block; `ranks`: positions in the frequency table. Token i belongs to lane i mod 1024."""
    shares = shares.astype(np.uint64)
    starts = np.cumsum(shares) - shares
    states, words = np.full(LANES, _LOW, np.uint64), []
    for at in range((len(ranks) - 1) // LANES * LANES, -1, -LANES):
        step = ranks[at:at + LANES]
        f, x = shares[step], states[:len(step)]
        full = x >= (f << (np.uint64(63) - _P))
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[:len(step)] = (whole << _P) + (x - whole * f) + starts[step]
    return states, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)


def decode(n: int, states: np.ndarray, words: np.ndarray, shares: np.ndarray) -> np.ndarray:
    rank_at = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)
    shares = shares.astype(np.uint64)
    starts = np.cumsum(shares) - shares
    states, out, used = states.copy(), np.empty(n, np.uint32), 0
    for at in range(0, n, LANES):
        x = states[:min(LANES, n - at)]
        slot = x & np.uint64((1 << PRECISION) - 1)
        rank = rank_at[slot]
        out[at:at + LANES] = rank
        x = shares[rank] * (x >> _P) + slot - starts[rank]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[used:used + len(low)]
        used += len(low)
        states[:len(x)] = x
    return out


def _segment(doc_ids: list[int], ids: list[np.ndarray]) -> dict:
    tokens = np.concatenate(ids)
    symbols, shares = frequencies(tokens)
    ranks, blocks = np.searchsorted(symbols, tokens), []
    for at in range(0, len(tokens), BLOCK_TOKENS):
        states, words = encode(ranks[at:at + BLOCK_TOKENS], shares)
        blocks.append({"n": len(ranks[at:at + BLOCK_TOKENS]), "states": states.tobytes(), "words": words.tobytes(),
                       "crc32": zlib.crc32(tokens[at:at + BLOCK_TOKENS].astype("<u4"))})
    return {"first_id": doc_ids[0], "doc_ids": np.array(doc_ids, "<i8").tobytes(), "lengths": np.array([len(x) for x in ids], "<i8").tobytes(),
            "n_tokens": len(tokens), "symbols": symbols.tobytes(), "counts": shares.tobytes(), "blocks": blocks}


class ChunkTokenizer:
    """Ids of whole texts, each distinct run of characters between ASCII white space encoded once.

    Right for tokenizers that ignore letter case, drop white space and never join words across it or with
    punctuation, as the word-level one does. The runs seen last are remembered, so frequent words stay.
    """

    HELD = 500_000
    ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    #: Words of small Latin letters, for which the tokenizer's model can be asked directly.
    LATIN = re.compile(f"[a-z{ACCENTED}]+").fullmatch
    #: Punctuation that may follow them; an apostrophe may belong to the word.
    MARKS = b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: A special token, put between chunks so that one call encodes many.
        self.between, token = max(self.tokenizer.get_added_tokens_decoder().items())
        self.token = token.content
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        #: How the model spells letters.
        self.spelling = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in self.ACCENTED})

    def __call__(self, text: str | None) -> np.ndarray:
        data = (text or "").encode("utf-8", "replace")
        if b"<" in data:  # may hold the special token itself, which counts only in its own letter case
            return np.array(self.tokenizer.encode(data.decode(), add_special_tokens=False).ids, np.uint32)
        chunks = data.lower().split()
        if len(self.known) > self.HELD:
            self.known, self.older = {}, self.known
        ids = list(map(self.known.get, chunks))
        if None in ids:
            self._learn({c for c, known in zip(chunks, ids, strict=True) if known is None})
            ids = map(self.known.__getitem__, chunks)
        return np.frombuffer(b"".join(ids), np.uint32)

    def _learn(self, new: set[bytes]) -> None:
        known, older, tokenize = self.known, self.older, self.tokenizer.model.tokenize
        tailed, rest = [], set()
        for chunk in new:
            if chunk in older:
                known[chunk] = older[chunk]
                continue
            word = chunk.rstrip(self.MARKS)
            if word not in known or len(word) < len(chunk):
                if word.isalpha():
                    spelt = word.decode()
                elif self.LATIN(word.decode()):
                    spelt = word.decode().translate(self.spelling)
                else:
                    rest.add(chunk)
                    continue
                if word not in known:
                    known[word] = array("I", [token.id for token in tokenize(spelt)]).tobytes()
                if len(word) < len(chunk):
                    tailed.append((chunk, word, chunk[len(word):]))
        self._encode(rest | {tail for _, _, tail in tailed if tail not in known})
        for chunk, word, tail in tailed:
            known[chunk] = known[word] + known[tail]

    def _encode(self, chunks: set[bytes]) -> None:
        """By the whole tokenizer, many in one call."""
        if not chunks:
            return
        joined = b"".join([c + b" " + self.token.encode() + b" " for c in chunks]).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        coded, at = ids.tobytes(), 0
        for chunk, end in zip(chunks, np.flatnonzero(ids == self.between).tolist(), strict=True):
            self.known[chunk] = coded[4 * at:4 * end]
            at = end + 1


@lru_cache(maxsize=1)
def tokenizer_of_process(path: str) -> ChunkTokenizer:
    """One tokenizer for all tasks of a worker process, with what it has seen."""
    return ChunkTokenizer(path)


def _encoder(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenize, doc_ids, ids, held = tokenizer_of_process(tokenizer_path), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(tokenize(text), np.uint32(end_id)))
                held += len(ids[-1])
                if held >= SEGMENT_TOKENS:
                    yield pd.DataFrame([_segment(doc_ids, ids)])
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield pd.DataFrame([_segment(doc_ids, ids)])
    return run


def write_token_files(docs: DataFrame, target: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode whole texts (null: empty), each followed by `end_id`, and write them in ascending doc_id order.

    Takes doc_id and text and ignores other columns. Rows without doc_id are left out, as they have
    no place in the order; repeated doc_ids follow each other by text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null").repartitionByRange(
        parts, "doc_id").sortWithinPartitions("doc_id", "text").mapInPandas(
        _encoder(tokenizer_path, end_id), SEGMENT).write.parquet(target)


def decode_segment(row) -> Iterator[tuple[int, np.ndarray]]:
    """doc_id and ids of each document of a segment; raises if a block's checksum doesn't match."""
    symbols, shares = np.frombuffer(row.symbols, np.uint32), np.frombuffer(row.counts, np.uint32)
    parts = []
    for block in row.blocks:
        parts.append(symbols[decode(block["n"], np.frombuffer(block["states"], np.uint64), np.frombuffer(block["words"], np.uint32), shares)])
        if zlib.crc32(parts[-1].astype("<u4")) != block["crc32"]:
            raise ValueError(f"damaged block in the segment that begins with document {row.first_id}")
    ends = np.cumsum(np.frombuffer(row.lengths, "<i8"))
    yield from zip(np.frombuffer(row.doc_ids, "<i8").tolist(), np.split(np.concatenate(parts), ends[:-1]), strict=True)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            docs = list(decode_segment(row))
            lengths = np.array([len(x) for _, x in docs])
            yield pd.DataFrame({"doc_id": [i for i, _ in docs], "start": row.before + np.cumsum(lengths) - lengths, "n_tokens": lengths,
                                "ids_crc32": [zlib.crc32(x.astype("<u4")) for _, x in docs]})


def read_token_digests(spark: SparkSession, target: str) -> DataFrame:
    """Decode every document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    files = spark.read.parquet(target)
    starts = files.select("first_id", F.xxhash64("doc_ids", "symbols", "lengths").alias("segment"), "n_tokens")
    before = Window.orderBy("first_id", "segment")
    starts = starts.select("first_id", "segment", (F.sum("n_tokens").over(before) - F.col("n_tokens")).alias("before"))
    return files.withColumn("segment", F.xxhash64("doc_ids", "symbols", "lengths")).join(starts, ["first_id", "segment"]).drop(
        "segment").mapInPandas(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token file of all documents with the word-level tokenizer, then read its digests."""
    target = fresh_folder(spark, "token_files")
    write_token_files(read(spark, folder, "documents", "doc_id", "text"), target, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_digests(spark, target)
