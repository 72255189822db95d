"""Flat numpy views of text columns: bytes, words and rolling content hashes.

Word-level operators work on whole Arrow batches at once. A batch's texts lie end to end
in one byte buffer; words, word hashes and hashes of any stretch of words or bytes are
computed over that buffer with array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.session import fresh_work_dir

# Texts handled together hold about this many bytes; one longer text is handled alone.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14

# Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Stretches of this many codes or more aren't hashed by sums.
LONG_STRETCH = 512
BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers["base"]) < n:
        size = max(n, 1 << 21)
        for name, step in (("base", BASE), ("inverse", pow(BASE, -1, 2**64))):
            steps = np.full(size, step, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["base"], _powers["inverse"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close values lie far apart."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Stretches:
    """Hashes of any stretch of a sequence of 64-bit codes, from prefix sums.

    Such sums have collisions that can be constructed for stretches of about a thousand
    codes and more, so long stretches are hashed one by one.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        base, self.inverse = powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * base[: len(codes)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the codes in [start, end), the same wherever they lie."""
        found = mix((self.sums[end] - self.sums[start]) * self.inverse[start])
        for i in np.flatnonzero(end - start >= LONG_STRETCH).tolist():
            found[i] = xxhash.xxh3_64_intdigest(self.codes[start[i] : end[i]])
        return found

    def hash_all(self, length: int) -> np.ndarray:
        """Hash of every stretch of the given length (less than LONG_STRETCH), by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


class Texts:
    """The texts of one Arrow array as one byte buffer; a null is an empty text."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data and ends[-1] > ends[0] else np.zeros(0, np.uint8)
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words:
    """Start, end and hash of every word; ``offsets`` delimits the words of each text."""

    def __init__(self, texts: Texts, lower: bool = False):
        edge = np.zeros(len(texts.data) + 1, bool)
        edge[texts.offsets] = True
        solid = ~SPACE[texts.data]
        before = np.concatenate(([False], solid[:-1])) & ~edge[:-1] if len(solid) else solid
        after = np.concatenate((solid[1:], [False])) & ~edge[1:] if len(solid) else solid
        self.starts = np.flatnonzero(solid & ~before)
        self.ends = np.flatnonzero(solid & ~after) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        codes = Stretches((LOWER_CODES if lower else BYTE_CODES)[texts.data])
        self.hashes = codes.hash(self.starts, self.ends)


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all stretches of ``length`` units that lie within one text, and their texts."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(owner)) - first[owner] + offsets[:-1][owner], owner


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_BYTES of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // SLICE_BYTES + np.arange(len(size)) // SLICE_ROWS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as the BIGINT column Spark can hold."""
    return pa.array(x.view(np.int64))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the frame does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """The frame without columns that a result's own columns of these names replace."""
    own = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in own])


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A schema with further nullable fields at its end."""
    return T.StructType([*schema.fields, *(T.StructField(n, t) for n, t in fields)])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of earlier steps, and
    joins that follow start from a plain scan, whose skewed partitions Spark can split.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
