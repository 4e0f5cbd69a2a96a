"""Vectorised tokenization and n-gram extraction, producing 64-bit hashes in flat arrays.

Processing runs inside Spark tasks, on chunks of about 1 MB of whole texts. Null text is treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def unpack(cls, array: pa.Array | pa.ChunkedArray, dtype: type | str) -> "Ragged":
        """Interpret each element of a binary or string array as a row of packed ``dtype`` values."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        offsets = np.frombuffer(
            array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(
            sorted_rows.values[unique_indices],
            np.searchsorted(unique_indices, self.offsets),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        return np.bincount(self.rows, weights, len(self)).astype(float)

    def pack(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def lists(self) -> pa.Array:
        """Convert to an Arrow list array of signed integers, since Spark has no unsigned types."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(f"i{self.values.itemsize}")
        )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def tokenize_on_whitespace(texts: pa.Array) -> Ragged:
    """Lowercase A-Z, split on ASCII whitespace and return the token hashes."""
    text_bytes = _to_space_terminated_bytes(pc.ascii_lower(texts))
    return _hash_spans(text_bytes, *_find_runs(_is_non_whitespace(text_bytes.values)))


def tokenize_with_punctuation(texts: pa.Array) -> Ragged:
    """Return token hashes for lowercased alphanumeric runs in any script, and for runs of punctuation."""
    text_bytes = _to_space_terminated_bytes(pc.utf8_lower(texts))
    return _hash_spans(
        text_bytes,
        *_find_runs(
            _is_non_whitespace(text_bytes.values).view(np.uint8)
            + _is_alphanumeric(text_bytes.values)
        ),
    )


def tokenize_with_stems(texts: pa.Array, stem_bytes: int) -> Ragged:
    """Hash each lowercased alphanumeric run in any script, followed by its stem (the first ``stem_bytes`` bytes)."""
    text_bytes = _to_space_terminated_bytes(pc.utf8_lower(texts))
    starts, ends = _find_runs(_is_alphanumeric(text_bytes.values))
    words, stems = (
        _hash_spans(text_bytes, starts, stop)
        for stop in (ends, np.minimum(ends, starts + stem_bytes))
    )
    return Ragged(
        np.column_stack([words.values, ~stems.values]).ravel(), 2 * words.offsets
    )


def ngrams(tokens: Ragged, n: int, whole_if_short: bool = False) -> Ragged:
    """Hash each row's n-grams. With ``whole_if_short``, a non-empty row shorter than ``n`` becomes one n-gram."""
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], n - 1), 0)
    num_windows = max(len(padded) - n + 1, 0)
    hashes = padded[:num_windows]
    for shift in range(1, n):
        hashes = hashes * _HASH_MULTIPLIER + padded[shift : shift + num_windows]
    sizes = np.maximum(tokens.sizes - n + 1, whole_if_short & (tokens.sizes > 0))
    starts = tokens.offsets[:-1] + (n - 1) * np.arange(len(tokens))
    return Ragged.of_sizes(mix64(hashes[concat_ranges(starts, sizes)]), sizes)


def chunk_slices(array: pa.Array) -> list[slice]:
    """Return slices of about ``CHUNK_BYTES`` each. Elements are never split, so a long one can exceed that size."""
    lengths = (
        array.value_lengths()
        if pa.types.is_list(array.type)
        else pc.binary_length(array)
    )
    ends = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(array)])
    ]


def iter_chunked_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks by applying ``chunk_slices`` to ``column``."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch[column]))


def text_as_string(docs: DataFrame) -> Column:
    """Cast the ``text`` column to string, since an all-null column may have a different type."""
    return docs["text"].cast("string").alias("text")


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Iterable],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute_fn`` returns in schema order for each chunk of ``input_col``.

    Only ``input_col`` is sent to the Python worker, and only once regardless of how many output columns are
    used. Spark's default 64 MB Arrow batches are copied several times off-heap, so the session's batch size
    is set to ``BATCH_BYTES`` unless it is already configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names

    def process_batch(array: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(list(compute_fn(array[chunk])), names)
            for chunk in chunk_slices(array)
        ]
        return pa.concat_arrays(results)

    result_struct = arrow_udf(process_batch, output_schema)(input_col)
    return df.withColumns({name: result_struct[name] for name in names})


def _to_space_terminated_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each text with a trailing space appended."""
    text_bytes = Ragged.unpack(texts, np.uint8)
    return Ragged(
        np.insert(text_bytes.values, text_bytes.offsets[1:], _SPACE),
        text_bytes.offsets + np.arange(len(text_bytes) + 1),
    )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != _SPACE) & ~_in_char_range(data, "\t", "\r")


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the alphanumeric bytes in lowercased UTF-8 text.

    All non-ASCII characters count, except Latin-1, general (U+2000-203F) and CJK (U+3000-303F) punctuation.
    """
    mask = (
        (data >= 0x80) | _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9")
    )
    latin1_punct = np.flatnonzero(data == 0xC2)
    wide_punct = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [latin1_punct, latin1_punct + 1, wide_punct, wide_punct + 1, wide_punct + 2]
        )
    ] = False
    return mask


def _find_runs(char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of equal non-zero values. The last element must be zero."""
    boundaries = np.flatnonzero(char_classes != np.roll(char_classes, 1))
    start_indices = np.flatnonzero(char_classes[boundaries])
    return boundaries[start_indices], boundaries[start_indices + 1]


def _hash_spans(text_bytes: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Hash each byte span in full, reading it in 8-byte blocks."""
    num_blocks = (ends - starts + 7) // 8
    first_block_idx = np.cumsum(num_blocks) - num_blocks
    block_offsets = np.repeat(starts - 8 * first_block_idx, num_blocks) + 8 * np.arange(
        num_blocks.sum()
    )
    bytes_left = (np.repeat(ends, num_blocks) - block_offsets).astype(np.uint64)
    uint64_view = np.ndarray(
        len(text_bytes.values), "<u8", np.pad(text_bytes.values, (0, 8)), strides=(1,)
    )
    blocks = uint64_view[block_offsets] << (64 - 8 * np.minimum(bytes_left, 8))
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + bytes_left * _HASH_MULTIPLIER), first_block_idx
    )
    return Ragged(hashes, np.searchsorted(starts, text_bytes.offsets))
