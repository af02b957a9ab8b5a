"""Lossless serialization of vector batches into compressed binary values (bundles) for shuffling."""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header fields: vector count, rank (vector dimension) and element size in bytes.
HEADER_FORMAT = "<iii"


def serialize_vectors(vectors: np.ndarray) -> bytes:
    """Serialize a matrix of vectors as a header followed by a zstd-compressed payload.

    Values are laid out in column-major order and split into byte planes so signs and exponents compress well.
    """
    byte_planes = vectors.T.ravel().view(np.uint8).reshape(-1, vectors.itemsize).T
    payload = pa.compress(byte_planes.ravel(), "zstd", asbytes=True)
    return struct.pack(HEADER_FORMAT, *vectors.shape, vectors.itemsize) + payload


def deserialize_vectors(buffers: Sequence[pa.Buffer]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize one or more bundles, returning a single matrix and each bundle's starting row offset."""
    row_counts, (rank, *_), (itemsize, *_) = zip(
        *(struct.unpack_from(HEADER_FORMAT, buffer) for buffer in buffers)
    )
    vectors = np.empty((sum(row_counts), rank), f"f{itemsize}")
    offsets = np.cumsum(row_counts) - row_counts
    for buffer, offset, num_rows in zip(buffers, offsets, row_counts):
        value_bytes = np.empty((rank * num_rows, itemsize), np.uint8)
        byte_planes = pa.decompress(
            buffer[struct.calcsize(HEADER_FORMAT) :], value_bytes.size, "zstd"
        )
        for byte_index, plane in enumerate(
            np.frombuffer(byte_planes, np.uint8).reshape(itemsize, -1)
        ):
            value_bytes[:, byte_index] = plane
        vectors[offset : offset + num_rows] = (
            value_bytes.view(vectors.dtype).reshape(rank, num_rows).T
        )
    return vectors, offsets


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return an iterator of ``(value, indices)`` pairs, one per distinct value."""
    sort_indices = np.argsort(values, kind="stable")
    unique_values, offsets = np.unique(values[sort_indices], return_index=True)
    return zip(unique_values.tolist(), np.split(sort_indices, offsets[1:]))


def bundle_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each ``id, feeds, features`` batch to one ``block, ids, bundle`` row per destination block.

    The ``feeds`` column lists the destination blocks of each vector.
    """
    for batch in filter(len, batches):
        vectors = (
            pc.list_flatten(batch["features"]).to_numpy().reshape(batch.num_rows, -1)
        )
        parent_indices = pc.list_parent_indices(batch["feeds"]).to_numpy()
        for block, flat_indices in group_indices_by_value(
            pc.list_flatten(batch["feeds"]).to_numpy()
        ):
            rows = parent_indices[flat_indices]
            ids = pa.ListArray.from_arrays([0, len(rows)], batch["id"].take(rows))
            yield pa.record_batch(
                {
                    "block": np.int32([block]),
                    "ids": ids,
                    "bundle": [serialize_vectors(vectors[rows])],
                }
            )


def to_vector_table(block_table: pa.Table) -> pa.Table:
    """Return a block's vectors as ``id, features`` rows, deserializing ``bundle_by_block`` output if needed."""
    if "bundle" not in block_table.column_names:
        return block_table
    vectors, _ = deserialize_vectors(
        [bundle.as_buffer() for bundle in block_table["bundle"]]
    )
    features = pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1])
    return pa.table({"id": pc.list_flatten(block_table["ids"]), "features": features})
