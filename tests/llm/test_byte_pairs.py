import base64
import random

import numpy as np
import tiktoken

from hourcast.llm.byte_pairs import SPLIT_PATTERN, TreeEncoder, decode_tokens, encode_texts, read_rank_file


def plain_encoder():
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in read_rank_file().splitlines())}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_joined_halves_equal_one_pass():
    # Made-up texts that break words, contractions, blank runs and characters at the seams.
    rng, plain, tree = random.Random(3), plain_encoder(), TreeEncoder(read_rank_file(), part_chars=5)
    bits = ["they're", "'ll", "'", "s", " ", "  ", "\n", "\t ", "é", "漢字", "123", "==", "a" * 40, " ", "\x1c", "\x85", "😀", "the"]
    for _ in range(2000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 40)))
        ids = tree.encode(text)
        assert ids == plain.encode_ordinary(text), repr(text)
        assert tree.decode(ids) == text.encode()


def test_columns_round_trip(spark):
    texts = [None, "", " ", "x" * 30_000, "word " * 9_000, "word " * 9_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = decode_tokens(encode_texts(docs)).orderBy("doc_id").collect()
    plain = plain_encoder()
    for row, text in zip(rows, texts, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()
    assert encode_texts(docs.limit(0)).count() == 0
