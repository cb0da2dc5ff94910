"""Repeated runs of lines against a search of every run, and token counts of extreme texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm.bounds import value_bytes
from logtally.llm.line_runs import without_repeated_runs
from logtally.llm.vocabularies import PieceCache, byte_ranks, json_tokenizer, vocabulary

SCHEMA = "doc_id BIGINT, text STRING, first INT"


def plain(texts: list[tuple], least: int) -> list[tuple]:
    """Texts without each run of ``least`` words that begins at an earlier place as well."""
    lines = [(i, (text or "").split("\n")) for i, text, _ in texts]
    seen, out = set(), []
    for i, own in lines:
        drop = set()
        for a in range(len(own)):
            words = 0
            for b in range(a, len(own)):
                words += len(own[b].split())
                if words >= least:
                    run = tuple(own[a : b + 1])
                    if run in seen:
                        drop |= set(range(a, b + 1))
                    seen.add(run)
        out.append((i, "\n".join(line for n, line in enumerate(own) if n not in drop), len(own), len(drop)))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_equal_runs_go_as_in_a_plain_search(spark, seed):
    random = np.random.default_rng(seed)
    lines = np.array(["a b c", "d e", "f", "", "g h i j", "k l", "m n o", " ", "p q r s t"])
    texts = [(i, "\n".join(random.choice(lines, random.integers(1, 14))), 0) for i in range(60)]
    got = without_repeated_runs(spark.createDataFrame(texts, SCHEMA).repartition(5), least=9)
    assert sorted(tuple(r) for r in got.collect()) == plain(texts, 9)


def test_short_and_empty_texts_stay(spark):
    texts = [(1, "only a short text", 0), (2, "only a short text", 0), (3, "", 0), (4, None, 0)]
    got = without_repeated_runs(spark.createDataFrame(texts, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in got) == [(i, text, 0) for i, text, _ in texts]
    assert without_repeated_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    run = "\n".join(f"line {i} of a passage that stands in two texts" for i in range(8))
    texts = [(1, run, 0), (2, f"own\n{run}", 0), (2, "UNRELATED one\nUNRELATED two", 0)]
    got = without_repeated_runs(spark.createDataFrame(texts, SCHEMA)).collect()
    assert sorted(r.text for r in got) == sorted([run, "own", texts[2][1]])


@pytest.mark.parametrize("text", [" " * 10**6, "x" + " " * 10**6 + "y", "\n" * 30_000 + "z　" + "　" * 30_000, "a" * 10**6])
def test_very_long_runs_have_the_tokens_of_the_tokenizers_library(text):
    encode, sizes = byte_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    expected = json_tokenizer(vocabulary("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    ids = encode(text)
    assert ids.tolist() == expected
    assert sizes[ids].sum() == len(text.encode())


def test_bytes_of_rows_count_what_arrays_hold(spark):
    df = spark.createDataFrame([(["ab", None], 1), (None, 2)], "a ARRAY<STRING>, n INT")
    sizes = [r[0] for r in df.select(value_bytes(df["a"], df.schema["a"].dataType)).collect()]
    assert sizes == [16 + 10 + 8, 8]


def test_a_cache_of_long_strings_forgets_them():
    cache = PieceCache(lambda names: [list(name.encode()) for name in names], size=100)
    for text in ("a" * 90, "b" * 90, "c" * 5):
        ids, counts = cache.ids(pa.array([text, "x"]), np.array([0, 1, 0]))
        assert bytes(ids.tolist()).decode() == f"{text}x{text}" and counts.tolist() == [len(text), 1, len(text)]
    assert set(cache.rows) == {"c" * 5, "x"}
