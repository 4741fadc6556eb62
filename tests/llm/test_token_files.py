"""Token files against the tokenizer's library, document by document."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm.token_files import pack, read_token_files, token_files_job, unpack, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 70_001).astype("<u4")
    packed = pack(ids, bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    for first, last in [(0, len(ids)), (0, 0), (12_345, 12_346), (65_530, 65_560), (len(ids) - 3, len(ids))]:
        assert (unpack(packed, bits, first, last) == ids[first:last]).all()


def test_documents(spark, data_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    tokenizer, start = Tokenizer.from_file(FILE), 0
    got = {r.doc_id: tuple(r)[1:] for r in token_files_job(spark, f"{data_root}/sf0.01").collect()}
    assert got.keys() == texts.keys()
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_texts(spark, scratch):
    """Null, empty, repeated, very long and oddly spaced texts, and a special token's string."""
    texts = [None, "", "same", "same", " a  b \n c ", "x<|endoftext|>y", "word ñandú " * 60_000, "  é\t"]
    rows = [(i // 2 if i else None, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    write_token_files(docs, FILE, f"{scratch}/files")
    tokenizer = Tokenizer.from_file(FILE)
    want = sorted((-1 if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    read = read_token_files(spark, f"{scratch}/files").collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read)
    assert got == want
    in_order = sorted(read, key=lambda r: r.start)
    assert [r.doc_id for r in in_order] == sorted((r.doc_id for r in read), key=lambda x: (x is not None, x))
    assert [r.start for r in in_order] == np.cumsum([0] + [r.n_tokens for r in in_order])[:-1].tolist()
    write_token_files(docs.limit(0), FILE, f"{scratch}/empty")
    assert read_token_files(spark, f"{scratch}/empty").count() == 0
