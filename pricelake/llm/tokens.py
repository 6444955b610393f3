"""Counting subword tokens, with a shortcut for words that are one token.

A byte-level BPE tokenizer first splits a text into pieces and then merges
each piece's bytes.  Most pieces end as a single token.  Which vocabulary
strings do so is proved once, by encoding every one of them alone; pieces
found in that set count as one, and only the others are merged, each distinct
piece once per task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.corpus import read_documents, whole_text

# How byte-level BPE tokenizers split a text before merging.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

TOKEN_LIMIT = 1024
# Merged pieces remembered by a task before it starts afresh.
MEMO_PIECES = 1_000_000
# Longer texts are split piece by piece instead of into one list.
LIST_CHARS = 1 << 20


def whole_tokens(tokenizer) -> list[str]:
    """The vocabulary strings that encode alone as exactly one token."""
    own = set(tokenizer.get_added_tokens_decoder())
    ids = [i for i in tokenizer.get_vocab(with_added_tokens=True).values() if i not in own]
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [text for i, text, e in zip(ids, texts, encoded) if e.ids == [i]]


class _PieceCounts(dict):
    """Tokens per piece; a piece not seen yet is merged by the tokenizer."""

    def __init__(self, tokenizer, whole):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.whole = tokenizer, whole

    def __missing__(self, piece: str) -> int:
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n

    def trim(self) -> None:
        if len(self) > len(self.whole) + MEMO_PIECES:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))


def token_counter(tokenizer_file: str):
    """A column function giving a text's number of tokens.

    The file is read here and travels with the function, so executors need
    no copy.  Special tokens written inside a text count as one token each,
    as the tokenizer library treats them by default.  Tokenizers that
    normalise texts, or split them in another way, are refused.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    added = parts["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError(f"{tokenizer_file} has added tokens that depend on their surroundings")
    specials = sorted((t["content"] for t in added), key=len, reverse=True)
    whole = whole_tokens(Tokenizer.from_str(definition))

    @F.pandas_udf("long")
    def count_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import regex

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pieces = regex.compile(PIECE_PATTERN)
        special = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        counts = _PieceCounts(Tokenizer.from_str(definition), whole)

        def count(text: str) -> int:
            if len(text) > LIST_CHARS:
                return sum(counts[m.group()] for m in pieces.finditer(text))
            return sum(map(counts.__getitem__, pieces.findall(text)))

        for texts in batches:
            result = []
            for text in texts:
                if special is not None and special.search(text):
                    runs = special.split(text)
                    result.append(len(runs) - 1 + sum(map(count, runs)))
                else:
                    result.append(count(text))
            counts.trim()
            yield pd.Series(result, dtype="int64")

    return count_tokens


def count_document_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    A NULL or empty text has 0 bytes and 0 tokens.  Repeated rows are counted
    alike and all kept; an empty table gives an empty result.
    """
    text: Column = whole_text(F.col("text"))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counter(tokenizer_file)(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole documents table for the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_document_tokens(read_documents(spark, tables), os.path.join(folder, "byte_bpe_50k.json"))
