"""Encode texts with a byte-level BPE vocabulary, and decode them again.

All new words of a partition's texts are encoded together. An index maps each
mergeable pair of tokens to every place where the pair stands. The pairs are
merged in ascending order of their rank, each in all its places at once; places
where a merge makes a new pair join that pair's list. This equals merging each
word by itself, because in a vocabulary whose merges build on earlier ones a new
pair always ranks after the merge that made it, which is checked on loading.

Token ids are packed as little-endian unsigned 32-bit integers, the form that
training jobs read.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from quantlake.llm.tables import in_parts, read_table

#: How texts are cut into words: contractions, letters, digits or other characters after at most one space, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of ASCII characters only, which Python's own expressions cut several times faster.
ASCII_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
#: Words that a task remembers before it forgets those not met since the last time, and bytes of text that it encodes together.
_REMEMBERED, _TOGETHER = 200_000, 1 << 20
_END, _GONE = -1, -2


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it is visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merges of a byte-level BPE model.

    ``merges`` holds (left, right, merged) token ids in order of rank,
    ``bytes_of`` what each id stands for, and ``special`` the ids of texts that
    are never cut.
    """

    merges: tuple[tuple[int, int, int], ...]
    bytes_of: dict[int, bytes]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a ``tokenizers`` JSON file; one with another kind of model or other text preparation is an error."""
        data = json.loads(Path(path).read_text(encoding="utf-8"))
        model, cut = data["model"], data["pre_tokenizer"] or {}
        plain = not data["normalizer"] and not model.get("dropout") and not model.get("ignore_merges")
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"] or not plain:
            raise ValueError(f"{path} does not hold a plain byte-level BPE vocabulary")
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in data["added_tokens"]):
            raise ValueError(f"{path} has special tokens that take in the text around them")
        ids, byte = model["vocab"], {character: i for i, character in enumerate(byte_characters())}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merges = tuple((ids[a], ids[b], ids[a + b]) for a, b in pairs)
        made = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if len(made) < len(merges) or any(made.get(part, -1) >= rank for rank, merge in enumerate(merges) for part in merge[:2]):
            raise ValueError(f"{path} has merges that do not build on earlier ones")
        special = {token["content"]: token["id"] for token in data["added_tokens"]}
        bytes_of = {i: bytes(byte[c] for c in token) for token, i in ids.items() if token not in special}
        return cls(merges, bytes_of | {i: token.encode() for token, i in special.items()}, special)

    @cached_property
    def ranks(self) -> dict[tuple[int, int], int]:
        return {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        single = {value[0]: i for i, value in self.bytes_of.items() if len(value) == 1}
        return np.array([single[byte] for byte in range(256)])

    @cached_property
    def byte_ranks(self) -> np.ndarray:
        """Rank of each pair of bytes, -1 if they are not merged."""
        ids = self.byte_ids.tolist()
        return np.array([[self.ranks.get((a, b), -1) for b in ids] for a in ids])

    def decode(self, ids: bytes) -> str:
        """The text that packed token ids stand for, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def encode_words(self, words: Sequence[bytes]) -> list[np.ndarray]:
        """Token ids of words that are merged each by itself."""
        if not words:
            return []
        sizes = np.array([len(word) + 1 for word in words])
        ends = np.cumsum(sizes)
        token = np.full(ends[-1], _END)
        inside = np.ones(len(token), bool)
        inside[ends - 1] = False
        byte = np.zeros(len(token), np.uint8)
        byte[inside] = np.frombuffer(b"".join(words), np.uint8)
        token[inside] = self.byte_ids[byte[inside]]
        rank_at = np.where(inside[:-1] & inside[1:], self.byte_ranks[byte[:-1], byte[1:]], -1)
        by_rank = np.argsort(rank_at, kind="stable")
        found, starts = np.unique(rank_at[by_rank], return_index=True)
        places = {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(by_rank, starts[1:])) if rank >= 0}
        token, ranks = token.tolist(), self.ranks
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        active = list(places)
        heapq.heapify(active)

        def add(left: int, right: int, at: int) -> None:
            if (rank := ranks.get((left, right))) is not None:
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at)

        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            # In order from the left, so that of overlapping places the first is merged; others may be gone by now.
            for at in sorted(places.pop(rank)):
                if token[at] != left or token[second := after[at]] != right:
                    continue
                token[at], token[second] = merged, _GONE
                after[at] = follower = after[second]
                before[follower] = at
                add(merged, token[follower], at)
                if at and token[before[at]] != _END:
                    add(token[before[at]], merged, before[at])
        left_over = np.array(token)
        return [part[part >= 0] for part in np.split(left_over, ends[:-1])]


class Encoder:
    """Encodes texts one group after another and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known, self.older = vocabulary, {}, {}
        self.words, self.ascii_words = regex.compile(WORDS), re.compile(ASCII_WORDS, re.ASCII)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.special_ids = {text: np.array([i], "<u4").tobytes() for text, i in vocabulary.special.items()}

    def _words(self, text: str) -> list[str]:
        return (self.ascii_words if text.isascii() else self.words).findall(text)

    def _cut(self, text: str) -> list[str]:
        if not self.special or not any(token in text for token in self.special_ids):
            return self._words(text)
        parts = self.special.split(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self._words(part))]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Packed token ids of each text."""
        cut = [self._cut(text) for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known, self.older = {}, self.known
        self.known |= self.special_ids
        new = dict.fromkeys(word for words in cut for word in set(words).difference(self.known))
        self.known |= {word: self.older[word] for word in new.keys() & self.older.keys()}
        new = [word for word in new if word not in self.known]
        for word, ids in zip(new, self.vocabulary.encode_words([word.encode() for word in new])):
            self.known[word] = ids.astype("<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


def encoded_texts(docs: DataFrame, vocabulary_path: str | Path) -> DataFrame:
    """(doc_id, ids, decoded): each text of ``docs`` as packed token ids, and the text decoded from them.

    A missing text is an empty one; each row stays, other columns are left out.
    The vocabulary file is read once by Spark's driver and sent to the executors.
    One Python worker encodes and decodes a task's texts, part by part.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for part in in_parts(batches, "text", _TOGETHER):
            ids = encoder.encode(part["text"].to_pylist())
            decoded = pa.array(map(vocabulary.value.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    columns = [texts.schema["doc_id"], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return texts.mapInArrow(encoded, T.StructType(columns))


def token_digests(docs: DataFrame, vocabulary_path: str | Path) -> DataFrame:
    """Number of tokens of each text, and digests of its packed ids and of the text decoded from them."""
    return encoded_texts(docs, vocabulary_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | Path | None = None) -> DataFrame:
    """Every document's tokens as digests; the vocabulary is ``byte_bpe_50k.json`` in ``TOKENIZER_DIR`` unless given."""
    path = vocabulary_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, data_dir, "documents"), path)
