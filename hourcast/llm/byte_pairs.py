"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short, each part is encoded on its own, and encoded
neighbours are joined. Cutting a text may break a word at the seam, so a join encodes a
window around it anew. The window grows on either side until it reaches a place where a
blank follows a non-blank. The split pattern ends a match at every such place, whatever
stands before or after, and merges never cross a match. So tokens outside the window are
those of the whole text. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PART_CHARS = 4096
WINDOW_CHARS = 32
BLANKS = " \n\t\r"


class TreeEncoder:
    """Encodes texts with the merge ranks of a rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, part_chars: int = PART_CHARS):
        import tiktoken
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line.strip())}
        self.encode_part = tiktoken.Encoding("parts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                             special_tokens={}).encode_ordinary
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.part_chars = part_chars

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text."""
        if len(text) <= self.part_chars:
            return self.encode_part(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Token ids of ``left + right`` from those of both."""
        start, stop = _last_word_end(left), _first_word_end(right)
        before, after = left[start:], right[:stop]
        kept = len(left_ids) - len(self.encode_part(before))
        return left_ids[:kept] + self.encode_part(before + after) + right_ids[len(self.encode_part(after)):]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _last_word_end(text: str) -> int:
    """Last place where a blank follows a non-blank; 0 if there is none."""
    size = WINDOW_CHARS
    while True:
        low = max(1, len(text) - size)
        for i in range(len(text) - 1, low - 1, -1):
            if text[i] in BLANKS and not text[i - 1].isspace():
                return i
        if low == 1:
            return 0
        size *= 2


def _first_word_end(text: str) -> int:
    """First place where a blank follows a non-blank; the text's length if there is none."""
    return next((i for i in range(1, len(text)) if text[i] in BLANKS and not text[i - 1].isspace()), len(text))


_encoders: dict[bytes, TreeEncoder] = {}


def _encoder(rank_file: bytes) -> TreeEncoder:
    """One encoder per Python worker and rank file."""
    if rank_file not in _encoders:
        _encoders[rank_file] = TreeEncoder(rank_file)
    return _encoders[rank_file]


def read_rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with column ``ids``: the text's token ids as packed little-endian unsigned
    32-bit integers. A null text counts as empty and has no tokens. An existing column
    named ``ids`` is replaced; all others stay. The rank file (under 1 MB) is read by the
    calling process and sent to the tasks."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(tokenizer_dir))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            yield pd.Series([np.array(encoder.encode(t), "<u4").tobytes() if t else b"" for t in batch], dtype=object)

    return docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))


def decode_tokens(encoded: DataFrame, tokenizer_dir: str | None = None, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with column ``out``: the bytes of the packed token ids in ``ids`` (null: none)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_rank_file(tokenizer_dir))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            yield pd.Series([encoder.decode(np.frombuffer(b, "<u4").tolist()) if b else b"" for b in batch], dtype=object)

    return encoded.withColumn(out, decode.asNondeterministic()(F.col(ids)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, the digest of its token ids and that of the decoded bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_tokens(encode_texts(docs).drop("text")).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
