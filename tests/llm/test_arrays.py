"""Tests for the executor-side array helpers, checked against plain Python."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tracemart.llm import parcels
from tracemart.llm.string_sort import common_prefix_lengths, multikey_quicksort
from tracemart.llm.text_arrays import TextBlock, iter_block_slices, tokenize

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
similar_byte_strings = st.tuples(
    *[st.sampled_from([b"\0" * 5, b"aaaaa", b"aaaa\xff"])] * 4
).map(b"".join)


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("aAbéÉ\0 \n\N{NO-BREAK SPACE}", max_size=40), max_size=6
    )
)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    block = TextBlock.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = tokenize(block)
    expected = [(text or "").encode().lower().split() for text in texts]
    token_bytes = [
        block.data[start:end].lower() for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert [
        token_bytes[start:end] for start, end in zip(tokens.offsets, tokens.offsets[1:])
    ] == expected
    assert (
        len(set(token_bytes))
        == len(set(tokens.hashes))
        == len(set(zip(token_bytes, tokens.hashes)))
    )


def test_block_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * size if size else None for size in (3, 0, 50, 2, 2, 9, 0)])
    assert [
        text
        for block_slice in iter_block_slices(texts, 8)
        for text in texts[block_slice]
    ] == list(texts)
    assert not list(iter_block_slices(texts[:0]))


@hypothesis_settings
@given(st.lists(st.lists(similar_byte_strings, min_size=1), min_size=1))
def test_multikey_quicksort_sorts_each_group(groups):
    strings = np.frombuffer(b"".join(sum(groups, [])), np.uint8).reshape(-1, 20)
    order = multikey_quicksort(strings, np.array(list(map(len, groups))))
    expected = sum(map(sorted, groups), [])
    assert sorted(order) == list(range(len(strings)))
    assert list(map(bytes, strings[order])) == expected
    assert list(common_prefix_lengths(strings[order])) == [
        -1,
        *(len(commonprefix(p)) for p in zip(expected, expected[1:])),
    ]


def test_shard_payloads_round_trip():
    columns = [
        np.array([-(2**63), 7, 2**63 - 1]),
        np.array([0.5, np.inf, 2], np.float32),
        np.eye(3, 2, dtype=bool),
    ]
    batches = [
        parcels.build_shard_payloads(np.array([300, 0, 300]), columns, 301),
        parcels.build_payload_batch([(1, [np.empty(0)])]),
    ]
    assert [
        (shard, [values.tolist() for values in arrays])
        for shard, arrays in parcels.unpack_payloads(batches)
    ] == [
        (0, [[7], [np.inf], [[False, True]]]),
        (300, [[-(2**63), 2**63 - 1], [0.5, 2], [[True, False], [False, False]]]),
        (1, [[]]),
    ]
