"""Tests for word hashing and the exchange that sends corpus-wide counts to document blocks."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import generate_edge_case_rows, documents, split_on_whitespace
from wagebasket.llm.blocks import Blocks, compute_grand_totals
from wagebasket.llm.documents import select_keyed_texts
from wagebasket.llm.tasks import count_values
from wagebasket.llm.words import VERBATIM, Words

pieces = st.sampled_from(
    ["a", "é", "\x00", " ", "\n", "\x1f", "\xa0", "abcdefgh", "a" * 31]
)


@given(st.lists(st.lists(pieces, max_size=20).map("".join), max_size=5))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()), VERBATIM)
    assert words.counts().tolist() == [len(split_on_whitespace(text)) for text in texts]
    tokens = split_on_whitespace(" ".join(texts))
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


@pytest.mark.parametrize("relays", [1, 3])
def test_blocks_receive_corpus_wide_word_counts(spark, relays):
    rows = generate_edge_case_rows() + [(n, "often " * 100 * n) for n in range(6)]
    expected_counts = Counter(
        word for _, text in rows for word in split_on_whitespace(text)
    )

    def count_block_words(_block, rows):
        return count_values(Words(rows["text"], VERBATIM).hashes())

    def attach_corpus_counts(_block, rows, totals):
        words = Words(rows["text"], VERBATIM)
        word_counts = totals[0][np.unique(words.hashes(), return_inverse=True)[1]]
        return {
            "text": rows["text"],
            "counts": pa.ListArray.from_arrays(words.bounds, word_counts),
        }

    blocks = replace(
        Blocks.of(select_keyed_texts(documents(spark, rows)), 5000), relays=relays
    )
    totals = blocks.totals(count_block_words)
    assert compute_grand_totals(totals) == (
        len(expected_counts),
        expected_counts.total(),
    )
    actual = blocks.apply(
        [totals], attach_corpus_counts, "text string, counts array<bigint>"
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.counts == [
            expected_counts[word] for word in split_on_whitespace(row.text)
        ]
