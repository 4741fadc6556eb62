"""Count the tokens of texts, encoding each distinct text once per tokenizer version.

Counts are kept in a cache table (tokenizer, content, n_tokens), where the
first two are digests.  A run joins its texts to the cache, encodes one copy
of each text that it lacks, and appends those counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.rows import with_text_results
from meterline.session import scratch_path
from meterline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 512
CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


class TokenCounter:
    """Token counts exactly as the tokenizer's library gives them, without added special tokens.

    A byte-level tokenizer splits before each run of white space, so words
    are encoded separately and their counts remembered.  Texts where a split
    at single spaces could cut through a run of white space, or that hold an
    added token, are encoded whole; so are all texts of other tokenizers.
    """

    REMEMBERED = 800_000
    CUT_RUN = re.compile(r"\s \s|\s \Z")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        self.by_word = (
            parts["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split["add_prefix_space"]
        )
        self.added = [x["content"] for x in parts["added_tokens"]]
        self.words: dict[str, int] = {}

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __call__(self, texts: list[str]) -> list[int]:
        split = [text.split(" ") if self.splits(text) else None for text in texts]
        if len(self.words) > self.REMEMBERED:
            self.words.clear()
        self.learn(set().union(*[x[1:] for x in split if x]) - self.words.keys())
        return [
            self.whole(x[0]) + sum(map(self.words.__getitem__, x[1:])) if x else self.whole(text)
            for text, x in zip(texts, split, strict=True)
        ]

    def splits(self, text: str) -> bool:
        return self.by_word and not any(x in text for x in self.added) and not self.CUT_RUN.search(text)

    def learn(self, words: set[str]) -> None:
        """Encode words, each with the space before it: all in one text, but for those that touch white space."""
        plain = [x for x in words if x and not x[0].isspace() and not x[-1].isspace()]
        begins = np.cumsum([0] + [len(x) + 1 for x in plain])
        found = self.tokenizer.encode("".join(f" {x}" for x in plain), add_special_tokens=False)
        starts = np.fromiter((x[0] for x in found.offsets), np.int64, len(found.ids))
        counts = np.bincount(np.searchsorted(begins, starts, side="right") - 1, minlength=len(plain))
        self.words.update(zip(plain, counts.tolist(), strict=True))
        self.words.update((x, self.whole(f" {x}")) for x in words.difference(plain))


def content_digest(text_col: str) -> Column:
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """The cache, empty if nothing has been written there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache_path)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, n_bytes, n_tokens) for each row of ``docs``; new counts are appended to the cache.

    A null text counts as an empty one: no bytes, no tokens.  Ids may repeat
    or be null.  Other columns play no part.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)
    counters: list[TokenCounter] = []

    def results(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not counters:
            counters.append(TokenCounter(shared.value))
        return {"n_tokens": pa.array(counters[0]([x or "" for x in batch.column("text").to_pylist()]), pa.int64())}

    # Ids only choose which copy is encoded, so any stand-in for null will do.
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"), content_digest(text_col).alias("content"))
    cached = read_cache(spark, cache_path).where(F.col("tokenizer") == version).select("content", "n_tokens")
    misses = texts.select("content", "key").join(cached, "content", "left_anti").groupBy("content").agg(F.min("key").alias("key"))
    encoded = with_text_results(texts.join(misses.hint("shuffle_hash"), ["content", "key"], "left_semi"), "text", "n_tokens long", results)
    (
        encoded.groupBy("content")
        .agg(F.max("n_tokens").alias("n_tokens"))
        .select(F.lit(version).alias("tokenizer"), "content", "n_tokens")
        .write.mode("append")
        .parquet(cache_path)
    )
    counts = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    counts = counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col), size.alias("n_bytes"), content_digest(text_col).alias("content"))
    return rows.join(counts, "content").select(id_col, "n_bytes", "n_tokens")


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, tables_dir, "documents")
    counts = count_tokens(docs, tokenizer, scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
