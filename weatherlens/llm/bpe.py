"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Plain BPE applies merges in the order they were learnt. The same tokens come
out of one pass from left to right: for every prefix of a word exactly one
token can be the last of its encoding. That token ends there, and stays apart
from the last token of the prefix before it. An automaton over the vocabulary
lists the tokens ending at each position; a test on the merge ranks decides
whether two neighbours stay apart. Following the stored tokens backwards
gives the ids in time linear in the length of the word.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.llm.tokens import TextEncoder

# Stands for the end-of-word mark while words are matched: one character, private to this module.
_END = "\ue000"
_NEVER = 1 << 60
_PAIRS_KEPT = 1_000_000


class PrefixMerger:
    """Exact BPE ids of single pieces by prefix dynamic programming."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            model = json.load(source)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        vocabulary: dict[str, int] = model["vocab"]
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: rank of the merge that makes it, and its two parts
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = vocabulary[left], vocabulary[right]
            self.merges[a, b] = rank
            self.made.setdefault(vocabulary[left + right], (rank, a, b))
        self.automaton = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            if self.suffix and token.endswith(self.suffix) and token != self.suffix:
                token = token.removesuffix(self.suffix) + _END
            self.automaton.add_word(token, (number, len(token)))
        self.automaton.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens standing at one edge of a token while it is built, each with the rank at which it is merged away."""
        until, found = _NEVER, []
        while True:
            found.append((token, until))
            if token not in self.made:
                return found
            until, *parts = self.made[token]
            token = parts[side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE of the two tokens' joined text leaves the boundary between them.

        It does unless some pair facing each other across the boundary is
        merged before either is merged into its own token. Equal ranks go to
        the leftmost pair.
        """
        rank = self.merges.get
        return not any(
            rank((a, b), _NEVER) < a_until and rank((a, b), _NEVER) <= b_until and (a, b) in self.merges
            for a, a_until in self._edge(left, 1)
            for b, b_until in self._edge(right, 0)
        )

    def encode(self, piece: str) -> list[int]:
        """Ids of one pre-split piece, spelt in the vocabulary's characters."""
        length = len(piece)
        text = piece + _END if self.suffix else piece
        unfinished = length if self.suffix else -1  # the last character never stands without its end mark
        tokens, starts = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        apart = self.apart
        for end, (token, size) in self.automaton.iter(text):
            end += 1
            if tokens[end] >= 0 or end == unfinished:
                continue
            start = end - size
            if start:
                before = tokens[start]
                if before < 0:
                    continue
                known = apart.get((before, token))
                if known is None:
                    if len(apart) >= _PAIRS_KEPT:
                        apart.clear()
                    known = apart[before, token] = self.stay_apart(before, token)
                if not known:
                    continue
            tokens[end], starts[end] = token, start
        ids, at = [], len(text)
        while at:
            if tokens[at] < 0:
                raise ValueError(f"the vocabulary cannot spell {piece!r}")
            ids.append(tokens[at])
            at = starts[at]
        return ids[::-1]


class Codec:
    """Encoder and decoder of one tokenizer file, remembering the words it has met."""

    def __init__(self, path: str):
        self.encoder = TextEncoder(path, PrefixMerger(path).encode)
        self.tokenizer = self.encoder.tokenizer
        self.joins_with_space = self.tokenizer.decoder is None
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def encode(self, text: str | None) -> bytes:
        return self.encoder.encode(text)

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids, special tokens kept."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.joins_with_space:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """This process's codec for a tokenizer file."""
    return Codec(path)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `ids` (little-endian unsigned 32-bit) and the `decoded` text.

    Null and empty texts have no ids and decode to the empty text. Repeated
    rows stay repeated; other columns are left behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [own.encode(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array([own.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
