"""Encoding text with a trained byte-level BPE vocabulary, and decoding it again.

A text is cut into pieces by the vocabulary's split pattern.  Inside a piece,
two neighbouring bytes that occur side by side in no token of the vocabulary can
never end up in one token, so the piece is cut there for certain.  The fragments
are encoded one by one and their tokens put together; even a piece of a million
characters falls into short fragments, unless it repeats what tokens hold.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import read_documents

# The split pattern of byte-level vocabularies.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 300_000
ROWS_AT_ONCE = 500


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes with the vocabulary in a tokenizer's JSON file."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        self.to_letters = dict(enumerate(letters))
        to_byte = {c: b for b, c in enumerate(letters)}
        vocab = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ids = vocab
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.inside = {t[i:i + 2] for t in vocab for i in range(len(t) - 1)}
        self.bytes = {i: bytes(to_byte[c] for c in t) for t, i in vocab.items()}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.bytes |= {i: t.encode() for t, i in added.items()}
        self.added = added
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.split = regex.compile(SPLIT)
        self.known: dict[str, tuple[int, ...]] = {}

    def fragments(self, letters: str) -> Iterator[str]:
        """``letters`` cut wherever two neighbours occur side by side in no token."""
        start = 0
        for i in range(1, len(letters)):
            if letters[i - 1:i + 1] not in self.inside:
                yield letters[start:i]
                start = i
        yield letters[start:]

    def merge(self, fragment: str) -> list[int]:
        """Joins the pair of lowest rank, the leftmost first, until none is left."""
        if (whole := self.ids.get(fragment)) is not None and len(fragment) == 1:
            return [whole]
        part: list[str | None] = list(fragment)
        after = [*range(1, len(part)), -1]
        before = list(range(-1, len(part) - 1))
        heap = [(r, i, p) for i, p in enumerate(zip(part, part[1:])) if (r := self.ranks.get(p)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if part[i] != pair[0] or j < 0 or part[j] != pair[1]:
                continue
            part[i], part[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right >= 0 and (r := self.ranks.get(p := (part[left], part[right]))) is not None:
                    heapq.heappush(heap, (r, left, p))
        return [self.ids[p] for p in part if p is not None]

    def piece(self, text: str) -> tuple[int, ...]:
        letters = text.encode().decode("latin-1").translate(self.to_letters)
        found = tuple(itertools.chain.from_iterable(map(self.merge, self.fragments(letters))))
        if len(text) <= 64:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            self.known[text] = found
        return found

    def pieces(self, texts: list[str]) -> list[tuple[int, ...]]:
        """Looks all pieces up at once and encodes only those that are not known."""
        found = list(map(self.known.get, texts))
        if None in found:
            return [self.known.get(t) or self.piece(t) if f is None else f for t, f in zip(texts, found)]
        return found

    def encode(self, text: str) -> np.ndarray:
        parts: list[tuple[int, ...]] = []
        for i, stretch in enumerate(self.at_added.split(text) if self.at_added else [text]):
            parts.extend([(self.added[stretch],)] if i % 2 else self.pieces(self.split.findall(stretch)))
        return np.fromiter(itertools.chain.from_iterable(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def _coder(spec: str) -> BytePairCoder:
    return BytePairCoder(json.loads(spec))


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``ids`` (the tokens of the text) and ``decoded`` (the text that
    they give), for every row of ``docs``.  ``spec`` is the content of the
    tokenizer's JSON file.  A NULL text is encoded as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[at:at + ROWS_AT_ONCE]
                ids = [coder.encode(t or "") for t in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "ids": ids, "decoded": list(map(coder.decode, ids))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {kind}, ids array<int>, decoded string")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    coded = encode_documents(read_documents(spark, folder), tokenizer_file())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
