"""NumPy linear algebra kernels for the bounded-size Arrow blocks that Spark passes to a task."""

from __future__ import annotations

import functools
import gc
import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shelfwise.functions.bundles import (
    to_vector_table,
    serialize_vectors,
    group_indices_by_value,
    deserialize_vectors,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Work is chunked so that temporary matrices stay within roughly this many elements.
SCRATCH_CELLS = 1 << 20
CACHED_CELLS = 1 << 17
ITEMS_PER_SLAB = 2048
PAIRS_PER_SLAB = 1024
REPORT_BATCH_BYTES = 8 << 20
BUNDLE_BYTES = 16 << 20

# Ratings are divided by this scale so that their products cannot overflow. A power of two loses no precision.
RATING_SCALE = 2.0**512
LARGEST_COMPONENT = 1e38

# Above this ratio of Gram matrix trace to regularization, the normal equations are too ill-conditioned.
STEEPEST = 1e10
ROUNDING = 1e-14

# Report encodings, stored in the ``form`` column.
LISTED, SUMMED, PACKED, BUNDLED, BUNDLED_PAIRS = range(5)

# Starting bundle number for a block's second ``report_block`` call.
FIRST_REST_BUNDLE = 1 << 30

# A partner's range of bundled pairs. Each pair holds its rating, its duplicate count and its bundled vector's index.
LISTED_RUN = np.dtype([("start", "<i4"), ("size", "<i4")])

# A block quantizes its partial sums to integers only when they are large enough to benefit, and only
# those for which the relative error of the solution is provably below the tolerance.
PACKED_FROM_BYTES = 1 << 20
PACKING_TOLERANCE = 1e-6
MOST_UNITS = 2**31 - 2

# Error margin for angles computed with arccos, which is imprecise for angles near 0.
ANGLE_MARGIN = 1e-6

# A worker's imported libraries hold more Python objects than this threshold; a task holds far fewer.
LIBRARY_OBJECTS = 50_000


def freeze_worker_gc() -> None:
    """Exclude imported libraries from the garbage collection that Spark runs after every task.

    Traversing their objects takes longer than solving a small block and delays the next iteration.
    """
    if len(gc.get_objects()) > LIBRARY_OBJECTS:
        gc.freeze()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _to_native_matrix(column).astype(np.float64)


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return ``features`` as a matrix, dividing each row by its ``divisor`` if that column exists."""
    matrix = to_matrix(rows["features"])
    if "divisor" in rows.column_names:
        matrix /= rows["divisor"].to_numpy()[:, None]
    return matrix


def _to_native_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def _to_binary(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize each group of records to one binary value. Spark transfers bytes much faster than array elements."""
    offsets = (np.append(0, np.cumsum(counts)) * records[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, *map(pa.py_buffer, (offsets, records.tobytes()))],
    )


def _from_binary(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def _bundle_keys(reports: pa.Table) -> np.ndarray:
    return (
        reports["source"].to_numpy().astype(np.int64) << 32
        | reports["bundle"].to_numpy()
    )


def _deserialize_bundles(
    reports: pa.Table, form: int, lookup_keys: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all bundles of ``form`` as one matrix in key order, and the start row of each lookup key."""
    rows = np.flatnonzero(reports["form"].to_numpy() == form)
    if not len(rows):
        return np.zeros((0, width)), np.zeros(0, np.int64)
    keys, order = np.unique(_bundle_keys(reports)[rows], return_index=True)
    matrix, starts = deserialize_vectors(
        [reports["content"][row].as_buffer() for row in rows[order]]
    )
    return matrix, starts[np.searchsorted(keys, lookup_keys)]


def _decode_rating_pairs(
    reports: pa.Table, keys: np.ndarray, ranges: np.ndarray, rank: int
) -> tuple[np.ndarray, ...]:
    """Return the bundled vectors, and the vector index, rating and duplicate count of each pair in ``ranges``."""
    vectors, vector_starts = _deserialize_bundles(reports, BUNDLED, keys, rank)
    pairs, pair_starts = _deserialize_bundles(reports, BUNDLED_PAIRS, keys, 3)
    pair_idx = expand_ranges(pair_starts + ranges["start"], ranges["size"])
    ratings, copies, vector_idx = (column[pair_idx] for column in pairs.T)
    return (
        vectors,
        np.repeat(vector_starts, ranges["size"]) + vector_idx.astype(np.int64),
        ratings,
        copies.astype(np.int64),
    )


def _packed_sums_dtype(rank: int) -> np.dtype:
    return np.dtype(
        [
            ("unit", "<f8"),
            ("right", "<f8", (rank,)),
            ("matrix", "<i4", (rank * (rank + 1) // 2,)),
        ]
    )


def _pack_normal_equations(
    sums: np.ndarray, quant_steps: np.ndarray, rank: int
) -> np.ndarray:
    """Quantize upper-triangular normal equations to int32, nearly halving their size. Right-hand sides stay exact."""
    is_rhs = np.triu_indices(rank, m=rank + 1)[1] == rank
    records = np.empty(len(sums), _packed_sums_dtype(rank))
    records["unit"], records["right"] = quant_steps, sums[:, is_rhs]
    records["matrix"] = np.rint(sums.compress(~is_rhs, axis=1) / quant_steps[:, None])
    return records


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def gram_of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of each batch's ``features``."""
    for batch in batches:
        vectors = to_matrix(batch["features"])
        yield pa.record_batch(
            {"sums": to_list_array((vectors.T @ vectors).reshape(1, -1))}
        )


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def split_by_cost(
    elements: np.ndarray, costs: np.ndarray, budget: int
) -> list[np.ndarray]:
    """Split the elements, in order, into batches that exceed the budget by at most one element's cost."""
    return (
        np.split(elements, np.flatnonzero(np.diff(np.cumsum(costs) // budget)) + 1)
        if len(elements)
        else []
    )


def _as_single_batch(
    vectors: np.ndarray, ratings: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, ...]:
    return (
        vectors[None].astype(np.float64),
        ratings[None, :, None],
        copies[None, :, None],
    )


def _add_to_diagonals(matrices: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Add a column vector or a single value to the diagonal of each matrix in place, and return the stack."""
    np.einsum("...ii->...i", matrices)[...] += columns[..., 0]
    return matrices


class RidgeSolver:
    """Batched ridge regression that fits each id against the fixed vectors of its partners.

    If ``confidence`` is set, ratings are implicit feedback: unrated pairs have target 0 and are
    covered by the ``background`` Gram matrix, while rated pairs have target 1 and a higher weight.

    Finite ratings always produce finite vectors. A vector that would overflow float32 is scaled down to fit.
    """

    def __init__(
        self,
        penalty: float,
        confidence: float | None = None,
        background: np.ndarray | float = 0.0,
    ):
        self.penalty = penalty
        self.confidence = confidence
        self.background = background
        self.scale = RATING_SCALE if confidence is None else 1.0

    def solve_block(self, rows: pa.Table, partners: pa.Table) -> pa.Table:
        """Compute ``features`` for rows that hold all of an id's ratings, and partial ``sums`` for split ids."""
        freeze_worker_gc()
        partners = to_vector_table(partners)
        fixed_factors = _to_native_matrix(partners["features"])
        factor_idx = pc.index_in(
            pc.list_flatten(rows["partners"]), partners["id"].combine_chunks()
        ).to_numpy()
        ratings, copies, sizes = self._entries(rows)
        is_whole = rows["is_whole"].to_numpy()
        solutions = self._solve_runs(
            fixed_factors, factor_idx, ratings, copies, sizes, is_whole
        )

        sums, ends = [None] * len(sizes), np.cumsum(sizes)
        for row in np.flatnonzero(~is_whole):
            segment = slice(ends[row] - sizes[row], ends[row])
            sums[row] = self._sum_run(
                fixed_factors, factor_idx[segment], ratings[segment], copies[segment]
            ).ravel()
        return pa.table(
            {
                "id": rows["id"],
                "n_ratings": rows["n_ratings"],
                "features": to_list_array(solutions),
                "sums": pa.array(sums, pa.list_(pa.float64())),
            }
        )

    def report_block(
        self,
        rows: pa.Table,
        features: pa.ChunkedArray,
        most_listed: int,
        n_partitions: int = 1,
        is_rest: bool = False,
    ) -> pa.Table:
        """Build the report each partner needs from this block's rows, whose vectors are ``features``.

        Depending on its ``form``, a report either lists the partner's pairs or, if there are many, pre-aggregates
        them into the upper triangle of their normal equations. Up to ``most_listed`` pairs stay listed when
        aggregating would lose precision. For implicit feedback, a summed report with a null ``id`` and ``home``
        holds the block's contribution to the background Gram matrix.

        Partners are hash-partitioned across ``n_partitions`` tasks. Listed pairs and their vectors are sent in
        bundles, which deduplicate vectors shared by a partition's partners. If a block is reported in two calls,
        set ``is_rest`` on the second so that their bundle numbers do not collide.
        """
        freeze_worker_gc()
        vectors = _to_native_matrix(features)
        rank = vectors.shape[1]
        triu = np.triu_indices(rank, m=rank + 1)
        listed_bytes = 16 + 4 * rank
        summed_bytes = 8 * len(triu[0])

        ratings, copies, row_sizes = self._entries(rows)
        row_rating_counts = np.add.reduceat(copies, np.cumsum(row_sizes) - row_sizes)
        partners = (
            pc.list_flatten(rows["partners"]).combine_chunks().dictionary_encode()
        )
        order = pc.sort_indices(partners.indices).to_numpy()
        row_idx = np.repeat(np.arange(rows.num_rows, dtype=np.int32), row_sizes)[order]
        ratings, copies, sizes = (
            ratings[order],
            copies[order],
            np.bincount(partners.indices.to_numpy()),
        )
        starts = np.cumsum(sizes) - sizes
        n_ratings = np.add.reduceat(copies, starts)
        is_ill_conditioned = self._is_steep(
            np.add.reduceat(_squared_norms(vectors)[row_idx] * copies, starts),
            n_ratings,
        )
        is_summed = (sizes * listed_bytes > summed_bytes) & ~(
            is_ill_conditioned & (sizes <= most_listed)
        )
        forms = np.where(is_summed, SUMMED, LISTED)

        # A partner's weighted sum of max_squares bounds every matrix entry; the penalty bounds the effect of rounding.
        max_squares = np.abs(vectors).max(axis=1).astype(np.float64) ** 2
        weights = (
            copies
            if self.confidence is None
            else np.abs(self.confidence * ratings) * copies
        )
        quant_steps = (
            np.add.reduceat(max_squares[row_idx] * weights, starts) / MOST_UNITS
        )
        can_quantize = (quant_steps > 0) & (
            rank * quant_steps / 2 < PACKING_TOLERANCE * self.penalty * n_ratings
        )
        if np.count_nonzero(is_summed) * summed_bytes >= PACKED_FROM_BYTES:
            forms[can_quantize & is_summed] = PACKED

        def build_listed_reports(
            indices: np.ndarray, partition: int
        ) -> Iterator[pa.Table]:
            pair_idx = expand_ranges(starts[indices], sizes[indices])
            ranges = np.empty(len(indices), LISTED_RUN)
            ranges["start"], ranges["size"] = (
                np.cumsum(sizes[indices]) - sizes[indices],
                sizes[indices],
            )
            first_bundle = FIRST_REST_BUNDLE if is_rest else 0
            yield build_reports(
                indices,
                partitions[indices],
                _to_binary(ranges, np.ones_like(indices)),
                LISTED,
                first_bundle,
            )
            unique_rows, vector_idx = np.unique(row_idx[pair_idx], return_inverse=True)
            pairs = np.stack([ratings[pair_idx], copies[pair_idx], vector_idx]).T
            for form, matrix in (
                (BUNDLED, np.asarray(vectors[unique_rows], np.float32)),
                (BUNDLED_PAIRS, pairs),
            ):
                for bundle_id, chunk in enumerate(
                    np.array_split(matrix, math.ceil(matrix.nbytes / BUNDLE_BYTES)),
                    first_bundle,
                ):
                    yield build_reports(
                        None,
                        [partition],
                        pa.array([serialize_vectors(chunk)]),
                        form,
                        bundle_id,
                    )

        def compute_partial_sums(indices: np.ndarray) -> np.ndarray:
            segments = (
                slice(start, start + size)
                for start, size in zip(starts[indices], sizes[indices])
            )
            return np.array(
                [
                    self._sum_run(vectors, row_idx[seg], ratings[seg], copies[seg])[
                        triu
                    ]
                    for seg in segments
                ]
            )

        def encode_summed(indices: np.ndarray) -> pa.Array:
            return _to_binary(compute_partial_sums(indices), np.ones_like(indices))

        def encode_packed(indices: np.ndarray) -> pa.Array:
            return _to_binary(
                _pack_normal_equations(
                    compute_partial_sums(indices), quant_steps[indices], rank
                ),
                np.ones_like(indices),
            )

        def build_reports(
            indices: np.ndarray | None,
            destinations: Sequence,
            content: pa.Array,
            form: int,
            bundle_id: int,
        ) -> pa.Table:
            ids = (
                pa.nulls(1, partners.dictionary.type)
                if indices is None
                else partners.dictionary.take(indices)
            )
            return pa.table(
                {
                    "home": pa.array(destinations, pa.int32()),
                    "id": ids,
                    "n_ratings": [0] if indices is None else n_ratings[indices],
                    "source": pa.repeat(rows["block"][0], len(ids)),
                    "bundle": np.full(len(ids), bundle_id, np.int32),
                    "form": np.full(len(ids), form, np.int8),
                    "content": content,
                }
            )

        hashes = pd.util.hash_array(
            partners.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        reports = []
        partitions = (hashes % n_partitions).astype(np.int32)
        selected = np.flatnonzero(forms == LISTED)
        for partition, group_idx in group_indices_by_value(partitions[selected]):
            reports.extend(build_listed_reports(selected[group_idx], partition))
        for form, encode in ((SUMMED, encode_summed), (PACKED, encode_packed)):
            selected = np.flatnonzero(forms == form)
            for indices in split_by_cost(
                selected, np.full(len(selected), summed_bytes), REPORT_BATCH_BYTES
            ):
                reports.append(
                    build_reports(
                        indices, partitions[indices], encode(indices), form, 0
                    )
                )
        if self.confidence is not None:
            # The weights of a split id's rows sum to 1, so its vector is counted once.
            row_weights = row_rating_counts / rows["n_ratings"].to_numpy()
            gram = np.pad(
                (vectors.T * row_weights) @ vectors.astype(np.float64), ((0, 0), (0, 1))
            )
            content = _to_binary(gram[triu][None], np.ones(1, np.int64))
            reports.append(build_reports(None, [None], content, SUMMED, 0))
        return pa.concat_tables(reports)

    def solve_reports(self, reports: pa.Table, rank: int) -> pa.Table:
        """Solve for each id's ``features`` from all its reports, and list their source blocks in ``feeds``."""
        freeze_worker_gc()
        triu = np.triu_indices(rank, m=rank + 1)
        gram_triu = np.triu_indices(rank)

        def decode_sums(table: pa.Table) -> np.ndarray:
            return _from_binary(table["content"], np.dtype("<f8")).reshape(
                -1, len(triu[0])
            )

        def merge_partial_sums(
            sums: np.ndarray, packed: np.ndarray | tuple = ()
        ) -> np.ndarray:
            equations = np.zeros((rank, rank + 1))
            equations[triu] = sums.sum(axis=0)
            if len(packed):
                equations[gram_triu] += packed["unit"] @ packed["matrix"]
                equations[:, -1] += packed["right"].sum(axis=0)
            equations[:, :-1] += np.triu(equations[:, :-1], 1).T
            return equations

        all_reports, reports = reports, reports.filter(
            ~np.isin(reports["form"].to_numpy(), (BUNDLED, BUNDLED_PAIRS))
        )
        background = merge_partial_sums(
            decode_sums(reports.filter(reports["id"].is_null()))
        )[:, :-1]
        solver = RidgeSolver(self.penalty, self.confidence, background)
        # Sorting makes the summation order deterministic and puts null ids last.
        n_reports = reports.num_rows - reports["id"].null_count
        reports = reports.sort_by([("id", "ascending"), ("source", "ascending")])[
            :n_reports
        ]
        ids = reports["id"].combine_chunks().dictionary_encode()
        id_starts = np.flatnonzero(np.diff(ids.indices.to_numpy(), prepend=-1))
        is_listed, is_summed, is_packed = (
            reports["form"].to_numpy() == form for form in (LISTED, SUMMED, PACKED)
        )
        n_ratings = np.add.reduceat(reports["n_ratings"].to_numpy(), id_starts)

        ranges = _from_binary(reports["content"].filter(is_listed), LISTED_RUN)
        lengths = np.zeros(n_reports, np.int64)
        lengths[is_listed] = ranges["size"]
        n_pairs, n_sums, n_packed = (
            np.add.reduceat(n, id_starts, dtype=int)
            for n in (lengths, is_summed, is_packed)
        )
        vectors, vector_idx, ratings, copies = _decode_rating_pairs(
            all_reports, _bundle_keys(reports)[is_listed], ranges, rank
        )
        solutions = solver._solve_runs(
            vectors, vector_idx, ratings, copies, n_pairs, n_sums + n_packed == 0
        )

        sums = decode_sums(reports.filter(is_summed))
        pair_ends = np.cumsum(n_pairs)
        sum_ends = np.cumsum(n_sums)
        packed = _from_binary(
            reports["content"].filter(is_packed), _packed_sums_dtype(rank)
        )
        packed_ends = np.cumsum(n_packed)
        for row in np.flatnonzero(n_sums + n_packed):
            segment = slice(pair_ends[row] - n_pairs[row], pair_ends[row])
            row_packed = packed[packed_ends[row] - n_packed[row] : packed_ends[row]]
            equations = merge_partial_sums(
                sums[sum_ends[row] - n_sums[row] : sum_ends[row]], row_packed
            )
            problem = _as_single_batch(
                vectors[vector_idx[segment]], ratings[segment], copies[segment]
            )
            solutions[row] = solver._features(
                solver._solve_partly_summed(equations, *problem, n_ratings[row])
            )[0]
        offsets = np.append(id_starts, n_reports).astype(np.int32)
        source_blocks = pa.ListArray.from_arrays(
            offsets, reports["source"].combine_chunks()
        )
        return pa.table(
            {
                "id": ids.dictionary,
                "n_ratings": n_ratings,
                "feeds": source_blocks,
                "features": to_list_array(solutions),
            }
        )

    def solve_sums(self, sums: pa.Array, n_ratings: pa.Array) -> pa.Array:
        """Solve for ``features`` from the ``sums`` aggregated over all rows of a split id."""
        flat_equations = to_matrix(sums)
        rank = math.isqrt(flat_equations.shape[1])
        solutions = self._solve_equations(
            flat_equations.reshape(-1, rank, rank + 1), self._shrinkage(n_ratings)
        )
        return to_list_array(self._features(solutions))

    def explain_block(
        self, rows: pa.Table, partners: pa.Table, n_reasons: int
    ) -> pa.Table:
        """For each row and each of its ``targets``, return the partners whose ratings contribute most to the score.

        An id's vector is linear in its ratings, so each partner's contribution is solved for separately.
        A row of a split id carries the aggregated ``sums`` of the whole id, and ``pos`` ranks only within that row.
        """
        fixed_factors = to_matrix(partners["features"])
        ids = partners["id"].combine_chunks()
        rank = fixed_factors.shape[1]

        def lookup_indices(name: str) -> list[np.ndarray]:
            ends = np.cumsum(pc.list_value_length(rows[name]).to_numpy())
            return np.split(
                pc.index_in(pc.list_flatten(rows[name]), ids).to_numpy(), ends[:-1]
            )

        results, id_order = [], pc.rank(ids).to_numpy()
        columns = (rows[name].to_numpy() for name in ("ratings", "copies", "sums"))
        problems = zip(
            lookup_indices("partners"),
            lookup_indices("targets"),
            self._shrinkage(rows["n_ratings"]).ravel(),
            *columns,
        )
        for row, (rated, targets, reg, ratings, copies, sums) in enumerate(problems):
            if sums is None:
                u, s, vh = np.linalg.svd(
                    fixed_factors[rated] * np.sqrt(copies)[:, None], full_matrices=False
                )
                coefficients = (vh.T * (s / (s**2 + reg))) @ u.T * np.sqrt(copies)
            else:
                gram = sums.reshape(rank, rank + 1)[:, :-1]
                regularized_gram = gram + max(reg, ROUNDING * np.trace(gram)) * np.eye(
                    rank
                )
                coefficients = np.linalg.solve(
                    regularized_gram, fixed_factors[rated].T * copies
                )
            contributions = np.nan_to_num(
                fixed_factors[targets] @ coefficients * ratings
            )
            top_idx = np.argsort(-contributions, axis=1)[:, :n_reasons]
            top_values = np.take_along_axis(contributions, top_idx, axis=1)
            positions = (
                np.lexsort((id_order[rated[top_idx]], -top_values))
                .argsort(axis=1)
                .astype(np.int32)
                + 1
            )
            results.append(
                (
                    np.full(top_idx.size, row),
                    np.repeat(targets, top_idx.shape[1]),
                    rated[top_idx],
                    top_values,
                    positions,
                )
            )
        row_idx, targets, partner_idx, values, positions = (
            np.concatenate(parts, axis=None) for parts in zip(*results)
        )
        keys = {
            "id": rows["id"].take(row_idx),
            "target": ids.take(targets),
            "partner": ids.take(partner_idx),
        }
        return pa.table({**keys, "share": values, "pos": positions})

    def _entries(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled ratings and duplicate counts of all pairs, and the number of pairs in each row."""
        ratings, copies = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("ratings", "copies")
        )
        return (
            ratings / self.scale,
            copies,
            pc.list_value_length(rows["ratings"]).to_numpy(),
        )

    def _sum_run(
        self,
        fixed_factors: np.ndarray,
        factor_idx: np.ndarray,
        ratings: np.ndarray,
        copies: np.ndarray,
    ) -> np.ndarray:
        """Accumulate the normal equations for one segment of pairs, in chunks that fit the CPU cache."""
        chunks = (
            slice(start, start + PAIRS_PER_SLAB)
            for start in range(0, len(factor_idx), PAIRS_PER_SLAB)
        )
        problems = (
            _as_single_batch(
                fixed_factors.take(factor_idx[chunk], axis=0),
                ratings[chunk],
                copies[chunk],
            )
            for chunk in chunks
        )
        return sum(self._normal_equations(*problem)[0] for problem in problems)

    def _solve_runs(
        self,
        fixed_factors: np.ndarray,
        factor_idx: np.ndarray,
        ratings: np.ndarray,
        copies: np.ndarray,
        sizes: np.ndarray,
        should_solve: np.ndarray,
    ) -> np.ndarray:
        """Solve for the vector of each selected segment of pairs. Segments of equal size are batched into one call."""
        rank = fixed_factors.shape[1]
        starts = np.cumsum(sizes) - sizes
        sq_norms = _squared_norms(fixed_factors)
        solutions = np.zeros((len(sizes), rank), np.float32)
        for size in np.unique(sizes[should_solve]).tolist():
            same_size = np.flatnonzero(should_solve & (sizes == size))
            batch_size = max(
                1,
                min(
                    SCRATCH_CELLS // (rank * max(rank, size)),
                    CACHED_CELLS // (rank * size),
                ),
            )
            for batch in np.split(
                same_size, range(batch_size, len(same_size), batch_size)
            ):
                pair_idx = starts[batch, None] + np.arange(size)
                n_ratings = copies[pair_idx].sum(axis=1)
                is_ill_conditioned = self._is_steep(
                    (sq_norms[factor_idx[pair_idx]] * copies[pair_idx]).sum(axis=1),
                    n_ratings,
                )
                for solve, mask in (
                    (self._solve, ~is_ill_conditioned),
                    (self._solve_steep, is_ill_conditioned),
                ):
                    if mask.any():
                        idx = pair_idx[mask]
                        reg = self.penalty * n_ratings[mask, None, None]
                        problems = (
                            fixed_factors.take(factor_idx[idx], axis=0).astype(float),
                            ratings[idx, None],
                            copies[idx, None],
                        )
                        solutions[batch[mask]] = self._features(solve(*problems, reg))
        return solutions

    def _solve_partly_summed(
        self,
        equations: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        copies: np.ndarray,
        n_ratings: int,
    ) -> np.ndarray:
        """Solve one problem in which some pairs are listed and the rest are pre-aggregated into ``equations``."""
        reg = np.full((1, 1, 1), self.penalty * n_ratings)
        total = equations + self._normal_equations(x, y, copies)
        if not self._is_steep(np.trace(total[0]), n_ratings) or self._is_steep(
            np.trace(equations), n_ratings
        ):
            return self._solve_equations(total, reg)
        # The sums would be lost to rounding next to the listed vectors, so convert them to equivalent synthetic rows.
        eigvals, eigvecs = np.linalg.eigh(equations[:, :-1])
        is_significant = eigvals > ROUNDING * eigvals[-1]
        sqrt_eigvals = np.sqrt(eigvals[is_significant])
        eigvecs = eigvecs.T[is_significant]
        synthetic_rows = _as_single_batch(
            eigvecs * sqrt_eigvals[:, None],
            eigvecs @ equations[:, -1] / sqrt_eigvals,
            np.ones(len(sqrt_eigvals)),
        )
        stacked = (
            np.concatenate(parts, axis=1)
            for parts in zip((x, y, copies), synthetic_rows)
        )
        return self._solve_steep(*stacked, reg)

    def _is_steep(self, traces: np.ndarray, n_ratings: np.ndarray | int) -> np.ndarray:
        return (traces > STEEPEST * self.penalty * n_ratings) & (
            self.confidence is None
        )

    def _features(self, solutions: np.ndarray) -> np.ndarray:
        overflow_ratio = (
            np.abs(solutions).max(axis=1, keepdims=True) / LARGEST_COMPONENT
        )
        return (solutions / np.maximum(overflow_ratio, 1 / self.scale)).astype(
            np.float32
        )

    def _shrinkage(self, n_ratings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return self.penalty * n_ratings.to_numpy()[:, None, None]

    def _solve(
        self, x: np.ndarray, y: np.ndarray, copies: np.ndarray, reg: np.ndarray
    ) -> np.ndarray:
        _, size, rank = x.shape
        if self.confidence is not None or size >= rank:
            return self._solve_equations(self._normal_equations(x, y, copies), reg)
        # With fewer partners than dimensions, the dual system is smaller and has the same solution.
        dual = _add_to_diagonals(x @ x.mT, reg / copies)
        return (x.mT @ np.linalg.solve(dual, y))[..., 0]

    def _solve_steep(
        self, x: np.ndarray, y: np.ndarray, copies: np.ndarray, reg: np.ndarray
    ) -> np.ndarray:
        """Solve ill-conditioned problems by SVD, which stays accurate when a partner has a very large vector."""
        u, s, vh = np.linalg.svd(x * np.sqrt(copies), full_matrices=False)
        s = np.where(s > ROUNDING * s[:, :1], s, 0)[..., None]
        return (vh.mT @ (s / (s**2 + reg) * (u.mT @ (y * np.sqrt(copies)))))[..., 0]

    def _normal_equations(
        self, x: np.ndarray, y: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        """Return each problem's augmented matrix, with the right-hand side as the last column."""
        if self.confidence is not None:
            weight = self.confidence * y
            return x.mT @ np.concatenate(
                [x * (copies * weight), copies * (1 + weight)], axis=2
            )
        # Multiplying a matrix by its own transpose takes half the operations, and only duplicate pairs need a weight.
        weighted = x.copy()
        duplicate_idx = np.nonzero(copies[..., 0] != 1)
        weighted[duplicate_idx] *= np.sqrt(copies[duplicate_idx])
        return np.concatenate([weighted.mT @ weighted, x.mT @ (copies * y)], axis=2)

    def _solve_equations(self, equations: np.ndarray, reg: np.ndarray) -> np.ndarray:
        gram = equations[..., :-1] + self.background
        # Regularization smaller than the matrix's rounding error would leave it singular.
        reg = np.maximum(reg, ROUNDING * np.linalg.trace(gram)[:, None, None])
        return np.linalg.solve(_add_to_diagonals(gram, reg), equations[..., -1:])[
            ..., 0
        ]


def predict_block(rows: pa.Table, vectors: pa.Table) -> pa.Array:
    """Return the dot product for each row's ``user_id`` and ``item_id``, or null if either vector is missing."""
    predictions = np.zeros(rows.num_rows)
    is_known = np.zeros(rows.num_rows, bool)
    if vectors.num_rows:
        features = _to_native_matrix(vectors["features"])
        users, items = (
            pc.index_in(rows[key], vectors[key].combine_chunks(), skip_nulls=True)
            .fill_null(-1)
            .to_numpy()
            for key in ("user_id", "item_id")
        )
        is_known = (users >= 0) & (items >= 0)
        known_idx = np.flatnonzero(is_known)
        for chunk in np.split(
            known_idx, range(PAIRS_PER_SLAB, len(known_idx), PAIRS_PER_SLAB)
        ):
            products = features.take(users[chunk], axis=0).astype(np.float64)
            products *= features.take(items[chunk], axis=0)
            # Sum left to right so that the result is bit-identical to ``vectors.dot``.
            predictions[chunk] = functools.reduce(np.add, products.T)
    return pa.array(predictions, mask=~is_known)


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def compute_bounding_cone(block: pa.Table) -> pa.Table:
    """Return the ``axis`` and ``angle`` of a cone bounding a block's vectors, and their minimum and maximum norm."""
    directions, norms = _normalize_rows(_to_scaled_matrix(block))
    axis, _ = _normalize_rows(directions.sum(axis=0, keepdims=True))
    angle = np.arccos(np.clip((directions[norms > 0] @ axis.T).min(initial=1), -1, 1))
    bounds = {"angle": [angle], "shortest": [norms.min()], "longest": [norms.max()]}
    return pa.table(
        {"block": block["block"][:1], "axis": to_list_array(axis), **bounds}
    )


def select_candidate_blocks(
    queries: pa.Table, cones: pa.Table, positions: range
) -> pa.Table:
    """Rank cones by each query's score upper bound, and keep those at ``positions`` that exceed its ``floor``."""
    cones = cones.sort_by("block")
    axes = to_matrix(cones["axis"])
    angles, min_norms, max_norms = (
        cones[name].to_numpy() for name in ("angle", "shortest", "longest")
    )
    results = [(np.zeros(0, np.int64),) * 3]
    batch_size = max(1, SCRATCH_CELLS // len(axes))
    for start in range(0, queries.num_rows, batch_size):
        batch = queries[start : start + batch_size]
        directions, norms = _normalize_rows(_to_scaled_matrix(batch))
        angle_gaps = (
            np.arccos(np.clip(directions @ axes.T, -1, 1)) - angles - ANGLE_MARGIN
        )
        cosines = np.cos(np.maximum(angle_gaps, 0))
        upper_bounds = (
            norms[:, None] * cosines * np.where(cosines > 0, max_norms, min_norms)
        )
        selected = np.lexsort((angle_gaps, -upper_bounds))[
            :, positions.start : positions.stop
        ]
        rows, columns = np.nonzero(
            np.take_along_axis(upper_bounds, selected, axis=1)
            > batch["floor"].to_numpy()[:, None]
        )
        results.append(
            (start + rows, selected[rows, columns], positions.start + columns)
        )
    rows, cone_idx, cone_positions = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "id": queries["id"].take(rows),
            "block": cones["block"].take(cone_idx),
            "place": cone_positions,
        }
    )


def top_k_by_overlap(
    requests: pa.Table, candidates: pa.Table, k: int, tolerance: float
) -> pa.Table:
    """Return the top candidates ``b`` for each request's ``mask``, scored as shared bits / sqrt(``n_users``).

    Keeps the top ``k`` and any within ``tolerance`` of the k-th score, but only the first ``k`` of any tied group.
    """

    def unpack_bits(masks: pa.ChunkedArray) -> np.ndarray:
        words = pc.list_flatten(masks).to_numpy().reshape(len(masks), -1)
        return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32)

    candidates = candidates.sort_by("b")
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    batch_size = max(1, SCRATCH_CELLS // max(1, candidates.num_rows))
    candidate_bits = unpack_bits(candidates["mask"]) if candidates.num_rows else None
    for start in range(0, requests.num_rows if candidates.num_rows else 0, batch_size):
        overlap = (
            unpack_bits(requests["mask"][start : start + batch_size]) @ candidate_bits.T
        ).astype(np.float64)
        # Divide before taking the square root so that equal ratios tie exactly in floating point.
        scores = np.sqrt(overlap**2 / candidates["n_users"].to_numpy())
        effective_k = min(k, candidates.num_rows)
        cutoffs = (
            np.partition(scores, -effective_k, axis=1)[:, [-effective_k]] - tolerance
        )
        rows, candidate_idx = np.nonzero((scores >= cutoffs) & (overlap > 0))
        order = np.lexsort((scores[rows, candidate_idx], rows))
        rows = rows[order]
        candidate_idx = candidate_idx[order]
        values = scores[rows, candidate_idx]
        is_excess_tie = np.zeros(len(rows), bool)
        is_excess_tie[k:] = (rows[k:] == rows[:-k]) & (values[k:] == values[:-k])
        results.append(
            (
                start + rows[~is_excess_tie],
                candidate_idx[~is_excess_tie],
                values[~is_excess_tie],
            )
        )
    rows, candidate_idx, values = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "mask": requests["mask"].take(rows),
            "b": candidates["b"].take(candidate_idx),
            "strength": values,
        }
    )


def top_k_by_dot_product(requests: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates by dot product for each request.

    Candidates that are in the request's ``skip`` list or do not score above its ``floor`` are excluded.
    """
    if not requests.num_rows or not candidates.num_rows:
        return _build_match_table(
            requests["id"][:0], np.zeros(0, np.int64), candidates["id"][:0], np.zeros(0)
        )
    k = min(k, candidates.num_rows)
    # Input order is nondeterministic; sort so that a retried task breaks ties the same way.
    requests = requests.sort_by("id")
    candidates = candidates.sort_by("id")
    items = _to_scaled_matrix(candidates)
    by_norm_desc = np.argsort(-np.linalg.norm(items, axis=1), kind="stable")
    ids = candidates["id"].take(by_norm_desc)
    items = items[by_norm_desc]

    skip = requests["skip"].combine_chunks()
    skip_rows = pc.list_parent_indices(skip).to_numpy()
    skip_idx = pc.index_in(skip.flatten(), ids.combine_chunks()).to_numpy()

    results = []
    batch_size = SCRATCH_CELLS // ITEMS_PER_SLAB
    for start in range(0, requests.num_rows, batch_size):
        batch = requests[start : start + batch_size]
        skip_slice = slice(*np.searchsorted(skip_rows, [start, start + batch_size]))
        queries = _to_scaled_matrix(batch)
        min_scores = batch["floor"].to_numpy()
        item_idx, scores = _scan_top_k(
            queries,
            min_scores,
            items,
            skip_rows[skip_slice] - start,
            skip_idx[skip_slice],
            k,
        )
        is_match = scores > -np.inf
        results.append(
            _build_match_table(
                batch["id"],
                is_match.sum(axis=1),
                ids.take(item_idx[is_match]),
                scores[is_match],
            )
        )
    return pa.concat_tables(results)


def attach_request_columns(
    matches: pa.Table, requests: pa.Table, column_names: Sequence[str]
) -> pa.Table:
    """Append the given columns of ``requests`` to ``matches``, joining on ``id``."""
    for name in column_names:
        rows = pc.index_in(matches["id"], requests["id"].combine_chunks())
        matches = matches.append_column(name, requests[name].take(rows))
    return matches


def merge_top_k_lists(matches: pa.Table, k: int) -> pa.Table:
    """Merge each id's match lists into a single top-``k`` list, breaking ties by ascending match id."""
    ids = matches["id"].combine_chunks().dictionary_encode()
    group_idx = np.repeat(
        ids.indices.to_numpy(), pc.list_value_length(matches["scores"]).to_numpy()
    )
    exploded = pa.table(
        {
            "owner": group_idx,
            **{
                name: pc.list_flatten(matches[name]) for name in ("scores", "match_ids")
            },
        }
    )
    keys = [
        ("owner", "ascending"),
        ("scores", "descending"),
        ("match_ids", "ascending"),
    ]
    order = pc.sort_indices(exploded.combine_chunks(), keys).to_numpy()
    sizes = np.bincount(group_idx)
    top_k = exploded.take(
        order[expand_ranges(np.cumsum(sizes) - sizes, np.minimum(sizes, k))]
    )
    unique_ids = pa.chunked_array([ids.dictionary])
    return _build_match_table(
        unique_ids, np.minimum(sizes, k), top_k["match_ids"], top_k["scores"].to_numpy()
    )


def _scan_top_k(
    queries: np.ndarray,
    min_scores: np.ndarray,
    items: np.ndarray,
    skip_rows: np.ndarray,
    skip_idx: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top item indices and scores, best first. A query stops early once item norms are too small to qualify."""
    top_idx = np.zeros((len(queries), k), dtype=np.int64)
    top_scores = np.full((len(queries), k), -np.inf)
    query_norms = np.linalg.norm(queries, axis=1)
    thresholds = min_scores.copy()
    for offset in range(0, len(items), ITEMS_PER_SLAB):
        is_active = query_norms * np.linalg.norm(items[offset]) > thresholds
        active = np.flatnonzero(is_active)
        if not len(active):
            break
        scores = queries[active] @ items[offset : offset + ITEMS_PER_SLAB].T
        in_chunk = (
            (skip_idx >= offset)
            & (skip_idx < offset + ITEMS_PER_SLAB)
            & is_active[skip_rows]
        )
        scores[
            np.searchsorted(active, skip_rows[in_chunk]), skip_idx[in_chunk] - offset
        ] = -np.inf

        is_candidate = scores > thresholds[active, None]
        if np.count_nonzero(is_candidate) > 2 * k * len(active):
            is_candidate &= scores >= np.partition(scores, -k, axis=1)[:, [-k]]
        rows, columns = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        if not len(rows):
            continue

        # Merge only the few scores above the threshold into each query's current top k.
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        improved = active[rows[starts]]
        counts = np.diff(starts, append=len(rows))
        padding = (0, 0), (0, counts.max())
        merged_scores = np.pad(top_scores[improved], padding, constant_values=-np.inf)
        merged_idx = np.pad(top_idx[improved], padding)
        insert_at = np.repeat(np.arange(len(counts)), counts), expand_ranges(
            np.full(len(counts), k), counts
        )
        merged_scores[insert_at], merged_idx[insert_at] = (
            scores[rows, columns],
            offset + columns,
        )
        selected = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
        top_idx[improved] = np.take_along_axis(merged_idx, selected, axis=1)
        top_scores[improved] = np.take_along_axis(merged_scores, selected, axis=1)
        thresholds[improved] = np.maximum(min_scores[improved], top_scores[improved, 0])
    order = np.argsort(-top_scores, axis=1)
    return np.take_along_axis(top_idx, order, axis=1), np.take_along_axis(
        top_scores, order, axis=1
    )


def _build_match_table(
    ids: pa.ChunkedArray,
    sizes: np.ndarray,
    matches: pa.ChunkedArray,
    scores: np.ndarray,
) -> pa.Table:
    """Build an ``id, match_ids, scores`` table for the ids that have at least one match."""
    offsets = np.append(0, np.cumsum(sizes[sizes > 0])).astype(np.int32)
    match_ids, values = (
        pa.ListArray.from_arrays(offsets, flat)
        for flat in (matches.combine_chunks(), scores)
    )
    return pa.table(
        {"id": ids.filter(sizes > 0), "match_ids": match_ids, "scores": values}
    )
