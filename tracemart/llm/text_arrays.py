"""Texts as numpy arrays of bytes and word hashes, for work inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**19

WHITESPACE = b" \t\n\v\f\r"

# The multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TextBlock(NamedTuple):
    """Whole texts end to end. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``, in UTF-8."""

    data: bytes
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """The block of an Arrow array of strings. Nulls are empty."""
        texts = texts.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )


class Words(NamedTuple):
    """The words of a block: where they lie, and their hashes. Those of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Cut the texts into runs of about ``block_bytes``, so that work arrays stay small. No text is divided."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = np.append(
        find_run_starts(np.cumsum(sizes, dtype=np.int64) // block_bytes), len(texts)
    ).tolist()
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The batches with all their columns, cut into the :func:`slices` of one of them."""
    return (batch[part] for batch in batches for part in iter_block_slices(batch[text]))


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, TextBlock]]:
    """The ``doc_id`` and ``text`` columns of the batches, block by block."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        texts = batch["text"]
        for part in iter_block_slices(texts, block_bytes):
            yield ids[part], TextBlock.of(texts[part])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of the given sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of the given sizes, its place in its run."""
    offsets = run_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where any of the columns has another value than just before, and the first place."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the sizes of the runs of equal values."""
    starts = find_run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """The value of each wanted key among the sorted ``keys``, or the default."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def sliding_uint64(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def tokenize(block: TextBlock, separators: bytes = WHITESPACE) -> Words:
    """The maximal runs of bytes other than the separators. Their 64-bit hashes take A to Z for a to z."""
    in_word = np.frombuffer(
        block.data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[block.offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    ends = np.flatnonzero(in_word & ~joined[1:]) + 1

    pieces = sliding_uint64(block.data.lower())
    lengths = ends - starts
    hashes = (
        mix64(pieces[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN
    )
    if len(long := np.flatnonzero(lengths > 8)):
        counts = (lengths[long] - 1) // 8
        word = np.repeat(long, counts)
        skipped = 8 + 8 * positions_in_runs(counts)
        further = mix64(
            pieces[starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix64(further + skipped.view(np.uint64) * GOLDEN), run_offsets(counts)[:-1]
        )
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def pad_between_texts(
    values: np.ndarray, offsets: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """The values with ``gap`` zeros before, between and after the texts, and the new place of each value.

    A value's neighbours up to that distance can then be read by shifting, and never belong to another text.
    """
    places = np.arange(len(values)) + gap * (run_ids(np.diff(offsets)) + 1)
    padded = np.zeros(len(values) + gap * len(offsets), values.dtype)
    padded[places] = values
    return padded, places
