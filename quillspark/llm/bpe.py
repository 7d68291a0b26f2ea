"""Byte-level BPE encoding and decoding as a tree reduction over text halves.

Token sequences form a monoid: a text's tokens are those of its halves joined. A join encodes
a small window around the cut again and grows it until both ends are breaks, places where a
letter or digit is followed by a space or line feed. The split pattern never matches across
such a place and never looks past it, so the tokens outside the window are final. Decoding
concatenates the bytes of the two halves.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from quillspark.session import limit_batches
from quillspark.tables import read_table

#: How the vocabulary's texts are split before merging; part of its definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
WINDOW_CHARS = 32
#: Texts coded before their ids are passed on.
ROWS_AT_ONCE = 128


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token and id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeCodec:
    """Encodes and decodes single texts by tree reduction."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        self.codec = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.leaf = leaf_chars
        self.n_bytes = np.zeros(max(ranks.values(), default=0) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.n_bytes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _direct(self, text: str) -> np.ndarray:
        return self.codec.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def _encode(self, text: str, low: int, high: int) -> np.ndarray:
        if high - low <= self.leaf:
            return self._direct(text[low:high])
        mid = (low + high) // 2
        left, right = self._encode(text, low, mid), self._encode(text, mid, high)
        start, end = self._window(text, low, mid, high)
        head = self._tokens_in(left[::-1], text[start:mid])
        tail = self._tokens_in(right, text[mid:end])
        return np.concatenate([left[: len(left) - head], self._direct(text[start:end]), right[tail:]])

    @staticmethod
    def _window(text: str, low: int, mid: int, high: int) -> tuple[int, int]:
        """The smallest grown window around ``mid`` that ends at breaks or at the node's ends."""

        def broken(at: int) -> bool:
            return text[at] in " \n" and text[at - 1].isalnum()

        reach, start, end = WINDOW_CHARS, None, None
        while start is None or end is None:
            if start is None:
                edge = max(low, mid - reach)
                start = next((i for i in range(mid - 1, edge, -1) if broken(i)), low if edge == low else None)
            if end is None:
                edge = min(high, mid + reach)
                end = next((i for i in range(mid + 1, edge) if broken(i)), high if edge == high else None)
            reach *= 2
        return start, end

    def _tokens_in(self, tokens: np.ndarray, text: str) -> int:
        """How many of the first ``tokens`` make up ``text``, whose end is a token's end."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.n_bytes[tokens[:size]]), size)) + 1 if size else 0

    def decode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) <= self.leaf:
            return self.codec.decode_bytes(tokens.tolist())
        mid = len(tokens) // 2
        return self.decode(tokens[:mid]) + self.decode(tokens[mid:])


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (token ids of the text) and ``decoded`` (the bytes that the ids stand for).

    One row per input row, repeated rows included; null and empty texts have no ids. Columns with those
    two names are replaced, all others are kept. The rank file is read once, on the driver, and sent to
    the executors (about 1 MB).
    """
    limit_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    rows = docs.drop("ids", "decoded")
    schema = StructType([*rows.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks.value)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                ids = [codec.encode(t.as_py() or "") for t in part.column(text)]
                columns = [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "ids", "decoded"])

    return rows.mapInArrow(code, schema)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens and digests of the ids and of the decoded bytes."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return digests(encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), rank_file))


def digests(coded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by a space), ``decoded_sha256``."""
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
