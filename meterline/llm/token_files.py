"""Store texts as token ids of fixed width, and read them back.

Ids take the fewest bits that hold the vocabulary, packed without gaps, so the
place of the k-th id follows from k and array operations unpack any stretch.
Documents lie end to end in order of their ids, in blocks.  A folder holds

* ``blocks``: Parquet files of rows (part, block, offset, bits, doc_ids, ends, ids).
  ``offset`` counts the part's ids before the block, ``ends`` those of the block
  up to the end of each document, and ``ids`` are the packed bits;
* ``parts``: (part, first), where ``first`` counts the ids of all earlier parts.

Spark commits these files whole, also when an executor is lost, in any store
that it can write to.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.textcodes import small_batches
from meterline.llm.token_counts import TOKENIZER_FILE, TokenCounter
from meterline.session import scratch_path
from meterline.sources.tables import read_table

END_OF_DOCUMENT = 2
BLOCK_IDS = 1 << 18
#: Text that is encoded at a time; the more, the more often a word repeats.
BATCH_BYTES = 8 << 20
#: Ids in the arrays that are handed to and from Spark: 32 bits, little end first.
PLAIN = np.dtype("<u4")
#: How byte-level vocabularies write a space.
BYTE_LEVEL_SPACE = "\u0120"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` bits of each id, lowest first."""
    places = np.arange(bits, dtype=PLAIN)
    out = []
    for first in range(0, len(ids), 1 << 16):  # a whole number of bytes each
        part = ids[first : first + (1 << 16), None]
        out.append(np.packbits(((part >> places) & 1).astype(np.uint8), bitorder="little").tobytes())
    return b"".join(out)


def unpack(packed: bytes, bits: int, first: int, last: int) -> np.ndarray:
    """The ids from place ``first`` up to ``last``, without reading those before them."""
    start = first * bits // 8
    data = packed[start : (last * bits + 7) // 8] + bytes(8)
    at = np.arange(first, last, dtype=np.int64) * bits - 8 * start
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # eight bytes from each byte on
    return ((windows[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(PLAIN)


class TokenEncoder(TokenCounter):
    """Token ids exactly as the tokenizer's library gives them, remembered by word."""

    def __init__(self, definition: str):
        super().__init__(definition)
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.after_space = np.array([x.startswith(BYTE_LEVEL_SPACE) for x in tokens])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, PLAIN)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; the distinct words of all texts are looked up once."""
        whole = {i for i, text in enumerate(texts) if not self.splits(text)}
        split = pc.split_pattern(pa.array(["" if i in whole else x for i, x in enumerate(texts)], pa.string()), " ")
        first, coded = split.offsets.to_numpy(), split.values.dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.words) > self.REMEMBERED:  # the words met first are the commonest
            self.words = dict(islice(self.words.items(), self.REMEMBERED // 2))
        known = list(map(self.words.get, words))
        new = [i for i, ids in enumerate(known) if ids is None]
        self.learn({words[i] for i in new})
        for i in new:
            known[i] = self.words[words[i]]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // PLAIN.itemsize
        starts, counts = np.cumsum(sizes) - sizes, sizes[codes]
        counts[first[:-1]] = 0  # a text's first word has no space before it
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])
        rest, cuts = np.frombuffer(b"".join(known), PLAIN)[places].tobytes(), (ends[first] * PLAIN.itemsize).tolist()
        return [
            self.encode(x if i in whole else x.split(" ", 1)[0]).tobytes() + rest[cuts[i] : cuts[i + 1]]
            for i, x in enumerate(texts)
        ]

    def learn(self, words: set[str]) -> None:
        """Encode new words in one text, each with the space before it, which marks the first of its ids."""
        plain = [x for x in words if x and not x[0].isspace() and not x[-1].isspace()]
        found = self.encode("".join(f" {x}" for x in plain))
        cuts = [*(np.flatnonzero(self.after_space[found]) * PLAIN.itemsize).tolist(), found.nbytes]
        ids = found.tobytes()
        self.words.update((x, ids[a:b]) for x, (a, b) in zip(plain, pairwise(cuts), strict=True))
        self.words.update((x, self.encode(f" {x}").tobytes()) for x in words.difference(plain))


#: The encoder of this Python worker, by tokenizer; tasks that follow find its words.
_encoders: dict[str, TokenEncoder] = {}


def encoder(definition: str) -> TokenEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = TokenEncoder(definition)
    return _encoders[definition]


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts, put ``end_id`` after each, and write them in order of ``id_col`` to a new folder.

    A null text is an empty one.  Documents without an id come first; those
    that share one stay separate, in a fixed order.  Other columns play no
    part.  An empty table gives files without rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast(definition)
    bits = max(TokenCounter(definition).tokenizer.get_vocab_size() - 1, end_id).bit_length()
    end = np.array([end_id], PLAIN).tobytes()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset, block = TaskContext.get().partitionId(), 0, 0
        doc_ids, encoded, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), PLAIN)
            ends = np.cumsum([len(x) // PLAIN.itemsize for x in encoded])
            row = {"part": [part], "block": [block], "offset": [offset], "bits": [bits]}
            row |= {"doc_ids": pa.array([doc_ids], pa.list_(id_type)), "ends": [ends], "ids": [pack(ids, bits)]}
            return pa.RecordBatch.from_pydict(row)

        for batch in small_batches(batches, "text", BATCH_BYTES):
            id_type = batch.schema.field("doc_id").type
            found = encoder(shared.value).ids(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                size += len(encoded[-1]) // PLAIN.itemsize
                if size >= BLOCK_IDS:
                    yield packed()
                    offset, block = offset + size, block + 1
                    doc_ids, encoded, size = [], [], 0
        if doc_ids:
            yield packed()

    order = ["doc_id", "_copy"]
    in_order = texts.withColumn("_copy", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"part long, block long, offset long, bits long, doc_ids array<{dict(texts.dtypes)['doc_id']}>, ends array<long>, ids binary"
    in_order.drop("_copy").mapInArrow(run, schema).write.parquet(f"{path}/blocks")
    # One row per task that wrote blocks.
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.max(F.col("offset") + F.element_at("ends", -1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document: ids of all documents before it, and its own.

    ``ids`` holds unsigned 32-bit integers, little end first, for ``numpy.frombuffer(ids, "<u4")``.
    """
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    id_type = dict(blocks.dtypes)["doc_ids"].removeprefix("array<").removesuffix(">")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids = batch.column("doc_ids")[i].values
                ends = batch.column("ends")[i].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(batch.column("ids")[i].as_py(), batch.column("bits")[i].as_py(), 0, int(ends[-1])).tobytes()
                cuts = zip((starts * PLAIN.itemsize).tolist(), (ends * PLAIN.itemsize).tolist(), strict=True)
                first = batch.column("first")[i].as_py() + batch.column("offset")[i].as_py()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": doc_ids,
                        "start": pa.array(first + starts),
                        "n_tokens": pa.array(ends - starts),
                        "ids": pa.array([ids[a:b] for a, b in cuts], pa.binary()),
                    }
                )

    return blocks.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files of the whole corpus."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
