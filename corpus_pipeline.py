"""Clean a corpus of documents and pack it into training sequences.

Each stage takes the documents that the one before it left, and returns
documents with the same columns; the last returns sequences.  ``run`` applies
all stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.decontamination import find_benchmark_passages
from meterline.llm.near_dedup import near_duplicate_groups
from meterline.llm.packing import pack_documents, same_text
from meterline.llm.suffix_dedup import remove_repeats
from meterline.llm.toxicity import score_toxicity, toxicity_labels
from meterline.session import scratch_path
from meterline.sources.tables import read_table


def keyed(docs: DataFrame) -> DataFrame:
    """Id and text of the documents, with all other columns in one, where no result can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("_others"))


def restored(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` for rows that were ``keyed``, with a new text and its length if one is given."""
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("_others")[c] for c in docs.columns}
    if text is not None:
        columns["text"] = text
        if "n_chars" in columns:
            columns["n_chars"] = F.coalesce(F.length(text), F.lit(0)).cast("long")
    return rows.select(*[value.alias(c) for c, value in columns.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject.

    Null and empty texts stay, and repeated rows are judged alike.
    """
    training = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(keyed(docs), training, toxicity_labels(spark, sf_dir))
    return restored(scored.where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows with the same id and text one stays.  Documents without words are
    like no other, so all of them stay.
    """
    others = near_duplicate_groups(docs.select("doc_id", "text")).where("NOT kept").select("doc_id").distinct()
    digest = keyed(docs).join(others, "doc_id", "left_anti").withColumn("_digest", F.xxhash64("text"))
    return restored(digest.dropDuplicates(["doc_id", "_digest"]), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the byte strings that an earlier one holds, or that they hold further up; one copy stays.

    All rows stay, those without text as they are.
    """
    cut = remove_repeats(keyed(docs), characters=True, keep_first=True)
    left = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return restored(cut, docs, left)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; all rows stay, those without text as they are."""
    found = find_benchmark_passages(keyed(docs), read_table(spark, sf_dir, "benchmark"))
    return restored(found, docs, F.col("clean"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with the ids of their documents."""
    return pack_documents(docs, same_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
