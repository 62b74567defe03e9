"""Personal data in texts, and the words that give it away.

Patterns find the protected entities: mail addresses, IP addresses, card and phone numbers.
The corpus then shows which other words reveal one of them. A word that stands next to the
same entity in several different contexts, and hardly occurs without it, tells a reader which
entity is meant even when that is masked. How much a word hides is measured in bits: minus
the base-2 logarithm of the share of texts with the word that hold the entity too. Each different
text counts once, and words inside entities don't count. Below ``GENERALISE_BITS`` the word is replaced by its type, below
``REMOVE_BITS`` it is removed. Only words that can name someone are considered: those that
begin with a capital letter or hold a digit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 60
LEAST_CONTEXTS = 3
GENERALISE_BITS = 1.0
REMOVE_BITS = 0.15
SPANS = "array<struct<kind:string,start:int,stop:int>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match takes whole runs of digits, so a search can skip their inner digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W_]+")
WORD_BREAK = r"[^\p{L}\p{N}]+"


def _luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, stop)`` of each protected entity, by start, then in the order of KINDS.

    Kinds are searched separately, leftmost first and without overlap within a kind. A match
    that fails its check is dropped and not tried again in part."""
    found, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and text[start - 1] in _LOCAL:
            start -= 1
        if start < sign and (domain := _DOMAIN.match(text, sign + 1)):
            found.append(("email", start, domain.end()))
            at = domain.end()
        else:
            at = sign + 1
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = [int(c) for c in m[0] if c not in " -"]
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with blanks in place of its entities."""
    if not spans:
        return text
    chars = list(text)
    for _, start, stop in spans:
        chars[start:stop] = " " * (stop - start)
    return "".join(chars)


def entity_contexts(docs: DataFrame) -> DataFrame:
    """``text_key, entity, context``: each entity's value and the words around it, for every mention."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["text_key"], batch["text"], strict=True):
                spans = entities(text or "")
                masked = _blanked(text or "", spans)
                for kind, start, stop in spans:
                    # The outermost words may be cut, so they don't count.
                    before = masked[max(0, start - CONTEXT_CHARS):start].split(" ")[1 if start > CONTEXT_CHARS else 0:]
                    after = masked[stop:stop + CONTEXT_CHARS].split(" ")[:-1 if stop + CONTEXT_CHARS < len(text) else None]
                    rows.append((key, f"{kind}:{text[start:stop]}", " ".join(before + after)))
            yield pd.DataFrame(rows, columns=["text_key", "entity", "context"])

    return docs.select(F.xxhash64("text").alias("text_key"), "text").mapInPandas(run, "text_key long, entity string, context string")


def revealing_words(docs: DataFrame) -> DataFrame:
    """``text_key, words``: for each text with revealing words, those words and the bits they hide."""
    @F.pandas_udf("string")
    def without_entities(texts: pd.Series) -> pd.Series:
        return pd.Series([_blanked(t or "", entities(t or "")) for t in texts], dtype=object)

    contexts = stored(entity_contexts(docs), "entity-contexts").select(
        "text_key", F.xxhash64("entity").alias("entity"), F.xxhash64("context").alias("context"), F.col("context").alias("around"))
    near = contexts.select("text_key", "entity", "context", F.explode(F.array_distinct(F.split("around", WORD_BREAK))).alias("word")).where(
        F.col("word").rlike(r"^\p{Lu}|\p{N}"))
    holders = contexts.select("text_key", "entity").distinct()
    sizes = holders.groupBy("entity").agg(F.count("*").alias("with_entity"))
    # At least these texts hold the word, and at most those with the entity hold both, which clears most pairs early.
    texts = near.select("word", "text_key").distinct().groupBy("word").agg(F.count("*").alias("texts"))
    pairs = (near.select("entity", "word", "context").distinct().groupBy("entity", "word").agg(F.count("*").alias("contexts"))
             .where(F.col("contexts") >= LEAST_CONTEXTS).join(sizes, "entity").join(texts, "word")
             .where(F.col("with_entity") > F.col("texts") * 2 ** -GENERALISE_BITS).select("word", "entity", "with_entity"))
    suspects = stored(pairs, "suspect-words")
    words = docs.where(F.col("text").isNotNull()).select(
        F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(F.split(without_entities("text"), WORD_BREAK))).alias("word"))
    held = stored(words.join(suspects.select("word").distinct(), "word").distinct(), "suspect-texts")
    totals = held.groupBy("word").agg(F.count("*").alias("total"))
    likely = suspects.join(totals, "word").where(F.col("with_entity") > F.col("total") * 2 ** -GENERALISE_BITS)
    both = held.join(likely, "word").join(holders, ["text_key", "entity"]).groupBy("word", "entity", "total").agg(F.count("*").alias("both"))
    telling = (both.groupBy("word").agg(F.greatest(F.lit(0.0), -F.log2(F.max(F.col("both") / F.col("total")))).alias("bits"))
               .where(F.col("bits") < GENERALISE_BITS))
    return held.join(telling, "word").groupBy("text_key").agg(F.collect_set(F.struct("word", "bits")).alias("words"))


def find_personal_data(docs: DataFrame, out: str = "personal_data") -> DataFrame:
    """``docs`` with column ``out``: spans ``(kind, start, stop)`` in code points, by start.

    Kinds are those of KINDS, then ``name`` and ``number`` for words to generalise and ``word``
    for words to remove; those never overlap an entity. A null or empty text has no spans. An
    existing column ``out`` is replaced; all other columns and repeated rows stay."""
    telling = stored(revealing_words(docs), "revealing-words").withColumnRenamed("text_key", "_text_key").withColumnRenamed("words", "_words")

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series, words: pd.Series) -> pd.Series:
        out = []
        for text, telling in zip(texts, words, strict=True):
            found = entities(text or "")
            if telling is not None and len(telling):
                bits, taken = {w["word"]: w["bits"] for w in telling}, list(found)
                for m in _WORD.finditer(text):
                    if m[0] in bits and not any(a < m.end() and m.start() < b for _, a, b in taken):
                        kind = "word" if bits[m[0]] < REMOVE_BITS else "number" if _DIGIT.search(m[0]) else "name"
                        found.append((kind, *m.span()))
                found.sort(key=lambda s: s[1])
            out.append([{"kind": k, "start": a, "stop": b} for k, a, b in found])
        return pd.Series(out, dtype=object)

    joined = docs.withColumn("_text_key", F.xxhash64("text")).join(telling, "_text_key", "left")
    return joined.withColumn(out, spans.asNondeterministic()(F.col("text"), F.col("_words"))).drop("_text_key", "_words")


def mask_personal_data(docs: DataFrame, found: str = "personal_data") -> DataFrame:
    """``docs`` with each span of column ``found`` replaced by its kind in angle brackets, or by nothing for ``word``."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans, strict=True):
            if found is not None and len(found):
                parts, at = [], 0
                for s in found:
                    if s["stop"] > at:
                        parts += [text[at:max(at, s["start"])], "" if s["kind"] == "word" else f"<{s['kind']}>" if s["start"] >= at else ""]
                        at = s["stop"]
                text = "".join(parts) + text[at:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", mask(F.col("text"), F.col(found)))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: entities by kind, a digest of their places, and all places found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("personal_data", lambda s: s["kind"].isin(*KINDS))
    kinds = F.transform("personal_data", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in KINDS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{k}") for k, others in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))
