"""Removal of repeated strings and passages, and near-duplicate groups, against brute force.

All texts are made up for these tests.
"""

import random
import re
from collections import Counter

import pytest

from meterline.llm import blocks, near_dedup
from meterline.llm.near_dedup import near_duplicate_groups
from meterline.llm.substring_dedup import remove_known_passages
from meterline.llm.suffix_dedup import remove_repeats


@pytest.fixture(autouse=True)
def many_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)


def spliced_texts(seed: int, alphabet: list[str], longest: int, joint: str = "") -> list[str | None]:
    """Texts that share stretches with each other, and odd ones."""
    r = random.Random(seed)
    base = [[r.choice(alphabet) for _ in range(r.randrange(longest))] for _ in range(25)]
    texts: list[str | None] = []
    for _ in range(100):
        a, b = r.choice(base), r.choice(base)
        i = r.randrange(len(a) + 1)
        texts.append(joint.join(a[i : i + r.randrange(longest)] + [r.choice(alphabet)] + b[r.randrange(len(b) + 1) :]))
    return [*texts, None, "", None, alphabet[0] * longest, texts[0], texts[0]]


@pytest.mark.parametrize("length", [8, 200])
def test_repeated_strings_are_removed_everywhere(spark, length):
    texts = spliced_texts(length, list("abcdé" if length < 100 else "abcdefghij é"), 6 * length)
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    # A column named as a result is replaced, another stays.
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, KEPT string, lang string")
    got = {r.doc_id: r for r in remove_repeats(rows.repartition(5), length=length).collect()}
    assert len(got) == len(texts) and got[0].lang == "y"
    for i, b in enumerate(raw):
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert sum(s.end - s.start for s in got[i].removed) == sum(gone)
        assert len(got[i].removed) == sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))


@pytest.mark.parametrize("length", [8, 200])
def test_first_copy_stays(spark, length):
    texts = spliced_texts(length + 1, list("abcdé" if length < 100 else "abcdefghij é"), 6 * length)
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), 5).toDF("doc_id long, text string")  # read in this order
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(rows, length=length, keep_first=True).collect()}
    seen: set[bytes] = set()
    for i, b in enumerate((t or "").encode() for t in texts):
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if b[k : k + length] in seen:
                gone[k : k + length] = [True] * length
            seen.add(b[k : k + length])
        assert got[i] == bytes(x for x, g in zip(b, gone) if not g)


def test_whole_characters_go(spark):
    """The repeated string begins and ends inside characters; both go, and a mark for broken text stays."""
    shared = "".join(f"{i}\u20ac" for i in range(100))
    texts = ["a \ufffd\U0001f600" + shared + "\u00e9", "b \U0001f680" + shared + "\u00ea"]  # the inner bytes of the outer characters are alike
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(rows, characters=True).collect()}
    assert got == {0: "a \ufffd", 1: "b "}


@pytest.mark.parametrize("window", [3, 13])
def test_passages_of_earlier_documents_are_removed(spark, window):
    texts = spliced_texts(window, ["a", "b", "é", "dd", "A", "e,"], 5 * window, joint=" \n")
    ids = random.Random(1).sample(range(-50, 500), len(texts))
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in zip(ids, texts)}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(i, first.get(key, i))
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_known_passages(rows.repartition(5), window=window).collect()}
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(gone))
        assert got[i].kept == " ".join(x for x, g in zip(w, gone) if not g)


@pytest.mark.parametrize("part_nodes", [8192, 40])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, part_nodes):
    monkeypatch.setattr(near_dedup, "PART_NODES", part_nodes)
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(50)]
    base = [[r.choice(vocabulary) for _ in range(r.randrange(120))] for _ in range(15)] + [["a", "b"]]
    texts: list[str | None] = [None, "", "A B", "a b", "a"]
    for _ in range(150):
        words = list(r.choice(base))
        for _ in range(r.randrange(5)):
            if words:
                words[r.randrange(len(words))] = r.choice(vocabulary)
        texts.append(" ".join(words))
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if x == high else x for i, x in root.items()}
    rows = spark.createDataFrame([*enumerate(texts), (None, "a b")], "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicate_groups(rows, shingle_words=4).collect()}
    assert {i: (len(sets[i]), root[i]) for i in sets} == {i: (got[i].n_shingles, got[i].component_id) for i in sets}
    assert got[None].component_id is None and got[None].kept


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(none).count() == 0
    assert remove_known_passages(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
