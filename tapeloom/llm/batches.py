"""Vectorized word hashing inside Spark tasks, operating directly on Arrow buffers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Process texts in slices of about this many bytes to bound task memory. A single longer text is never split.
SLICE_BYTES = 2**20

# Hash of the end-of-text token, also used as the start-of-text context for the next text.
END_TOKEN = 0

Columns = dict[str, np.ndarray | pa.Array | list]

# ``BYTE_MASKS[n]`` keeps the lowest n bytes.
BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into a list array by ``lengths``. Hashes become signed, as Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), signed
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts. Text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``.

    ``beginnings`` holds each word's prefix of up to eight bytes, packed little-endian.
    """

    hashes: np.ndarray
    beginnings: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def with_ends(self) -> "Words":
        """Return a copy with ``END_TOKEN`` appended to each text."""
        hashes, prefixes = (
            np.insert(values, self.bounds[1:], END_TOKEN)
            for values in (self.hashes, self.beginnings)
        )
        return Words(hashes, prefixes, self.bounds + np.arange(len(self.bounds)))

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a position-independent rolling hash of each word span, in constant time per span."""
        powers = np.cumprod(np.full(len(self.hashes) + 1, _GOLDEN_GAMMA, np.uint64))
        inverses = np.cumprod(
            np.full(len(powers), pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64)
        )
        prefix_sums = np.zeros(len(powers), np.uint64)
        np.cumsum(self.hashes * powers[:-1], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
        )


def hash_words(texts: pa.Array, *, plain: bool = False) -> Words:
    """Lowercase A-Z, tokenize on ASCII whitespace and compute a 64-bit hash per word. Null texts have no words.

    If ``plain`` is set, every non-alphanumeric ASCII character is also a delimiter.
    """
    data, offsets = _lower_case_bytes(texts)
    if plain:
        is_word_byte = (data >= 128) | (data - ord("a") < 26) | (data - ord("0") < 10)
    else:
        is_word_byte = (data != ord(" ")) & (data - ord("\t") > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    # A word's hash is the sum of the hashes of its eight-byte chunks, each mixed with its offset in the word.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[chunk_starts] & BYTE_MASKS[np.minimum(remaining, 8)]

    prefixes = read_chunks(starts, lengths)
    hashes = mix64(prefixes) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    run_ids, chunk_idx = expand_run_lengths((lengths[long_words] - 1) // 8)
    word_idx = long_words[run_ids]
    chunk_offsets = 8 * chunk_idx + 8
    np.add.at(
        hashes,
        word_idx,
        mix64(
            read_chunks(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            )
            + mix64(chunk_offsets)
        ),
    )
    return Words(mix64(hashes), prefixes, np.searchsorted(starts, offsets))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices, each covering about ``SLICE_BYTES`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in text_slices(batch[column]))


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to size-bounded slices of ``rows``. It must return the columns in ``ddl``, keyed by name."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def passthrough_columns(
    batch: pa.RecordBatch, *names: str, rows: np.ndarray | None = None
) -> Columns:
    """Return the named input columns, taken at the indices in ``rows`` if given."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }


def _lower_case_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, lowercased bytes padded with eight trailing spaces, and the offsets of the texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
    return np.frombuffer(data.lower() + b" " * 8, np.uint8), offsets - offsets[0]
