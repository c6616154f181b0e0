"""Exact SentencePiece encoding and decoding, with very large documents encoded across multiple tasks.

Text is split into chunks at fixed offsets, possibly mid-word. The state at a chunk boundary is the piece containing
the last character before it. Each chunk yields a transfer matrix: the best score from every entry state to every exit
state. The max-plus product of these small matrices determines the state at each boundary, after which each chunk is
backtracked independently. Single-chunk texts have no boundaries and skip straight to that last step.
"""

import os
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    replace,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casemart.errors import ConfigurationError
from casemart.llm.batches import (
    ARROW_BATCH_BYTES,
    Arrays,
    lengths_to_offsets,
    slice_batches,
    with_batch_columns,
)
from casemart.llm.lattice import SPACE_MARK, Lattice, find_best_state_path, lattice_of
from casemart.llm.steps import stepwise
from casemart.storage.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 16_384

# A Unicode noncharacter, so it never appears in a piece.
_SEPARATOR = "\U0010ffff"
_TRANSFER_MATRIX_SCHEMA = "struct<n_entries int, overhangs array<int>, cells array<int>, scores array<double>>"


class PieceTokenizer:
    """Tokenizer for a lossless BPE or unigram SentencePiece model (byte fallback, no text normalisation).

    The model file is read on the driver. It defaults to `DEFAULT_MODEL` in the directory given by the
    `TOKENIZER_DIR` environment variable.
    """

    def __init__(
        self, model_file: str | Path | None = None, chunk_chars: int = CHUNK_CHARS
    ):
        if model_file is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "Name a SentencePiece model file, or set TOKENIZER_DIR."
            )
        self._model = Path(
            model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._lattice = lattice_of(self._model)
        self._chunk_chars = chunk_chars
        if chunk_chars < self._lattice.longest_piece:
            raise ValueError(
                f"A chunk must hold the longest piece, of {self._lattice.longest_piece} characters."
            )
        probe = f"  Two  spaces,\ta ﬁ ligature\nand {_SEPARATOR} "
        if (
            self._lattice.processor.decode(self._lattice.processor.encode(probe))
            != probe
        ):
            raise ConfigurationError(
                "The model normalises text or has no byte fallback, which is not supported."
            )

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
        and_decode: bool = False,
    ) -> DataFrame:
        """Tokenize `docs`, returning one row per input row with the `keep` columns and SentencePiece `piece_ids`.

        Null text yields null and empty text yields an empty array. The `keep` columns may contain nulls or duplicates.
        `and_decode` adds the output of `decode` as `decoded`, using one Python worker per task instead of two.
        """
        text = replace(
            make_valid_utf8(col(text_col).cast("string")), lit(SPACE_MARK), lit(" ")
        )
        prefixed = when(col("text") == "", "").otherwise(
            concat(lit(self._lattice.prefix), "text")
        )
        is_long = coalesce(
            octet_length(col(text_col).cast("string")) >= self._chunk_chars, lit(False)
        )

        def prepare_docs(condition: Column) -> DataFrame:
            df = docs.filter(condition).select(
                struct(*keep).alias("row"), text.alias("text")
            )
            return df.withColumn("text", prefixed)

        short_docs = self._traced(prepare_docs(~is_long), col("text"), and_decode).drop(
            "text"
        )
        long_docs = self._encode_in_chunks(prepare_docs(is_long))
        encoded = short_docs.unionByName(
            self.decode(long_docs, text_col="decoded") if and_decode else long_docs
        )
        return encoded.select("row.*", *short_docs.columns[1:])

    def decode(
        self, encoded: DataFrame, ids_col: str = "piece_ids", text_col: str = "text"
    ) -> DataFrame:
        """Decode each array of ids into `text_col`, adding or replacing the column. A null array yields null.

        This is the inverse of `encode`, except that U+2581, SentencePiece's space marker, decodes to a space. Null
        and out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
        """
        decoded = with_batch_columns(
            encoded,
            [col(ids_col)],
            partial(_decode_ids, self._model),
            f"`{text_col}` binary",
        )
        return decoded.withColumn(
            text_col, make_valid_utf8(col(text_col).cast("string"))
        )

    def _traced(
        self, df: DataFrame, text: Column, and_decode: bool = False
    ) -> DataFrame:
        """Add the `piece_ids` of `text`. Batches are not split, since each distinct word is encoded once per batch."""
        schema = (
            "piece_ids array<int>, decoded string"
            if and_decode
            else "piece_ids array<int>"
        )
        return with_batch_columns(
            df,
            [text],
            partial(_encode_texts, self._model, and_decode),
            schema,
            ARROW_BATCH_BYTES,
        )

    def _encode_in_chunks(self, df: DataFrame) -> DataFrame:
        size = self._chunk_chars
        margin = self._lattice.longest_piece
        chunk = col("chunk")
        doc_keys = ["row", "digest"]
        df = df.withColumn("digest", xxhash64("text"))
        split_df = with_batch_columns(
            df,
            [col("text")],
            partial(_split_overlapping_chunks, size, margin),
            "windows array<string>",
        )
        split_df = split_df.select(
            *doc_keys, F.size("windows").alias("n_chunks"), "windows"
        )
        split_df = split_df.select(
            *doc_keys, "n_chunks", posexplode("windows").alias("chunk", "window")
        )
        # Chunk offsets within the window. There is no boundary before the first chunk or after the last.
        start = when(chunk > 0, margin).otherwise(0)
        end = when(chunk < col("n_chunks") - 1, start + size)

        with stepwise(df.sparkSession):
            chunks = materialize(
                split_df.repartition(*doc_keys, "chunk")
                .groupBy(*split_df.columns)
                .count()
            )
            inputs = [col("window"), start, end]
            compute_transfers = partial(_transfers, self._model)
            matrices = with_batch_columns(
                chunks, inputs, compute_transfers, f"transfer {_TRANSFER_MATRIX_SCHEMA}"
            )
            doc_matrices = matrices.groupBy(*doc_keys).agg(
                _collect_in_chunk_order("transfer").alias("transfers")
            )
            scanned = with_batch_columns(
                doc_matrices,
                [col("transfers")],
                _scan,
                "overhangs array<struct<chunk int, before int, after int>>",
            )
            overhangs = materialize(scanned.select(*doc_keys, inline("overhangs")))

        aligned_start = start + col("before")
        aligned_end = coalesce(end + col("after"), length("window"))
        joined = chunks.join(overhangs.hint("shuffle_hash"), [*doc_keys, "chunk"])
        encoded = self._traced(
            joined, col("window").substr(aligned_start + 1, aligned_end - aligned_start)
        )
        merged = encoded.groupBy(*doc_keys, "count").agg(
            flatten(_collect_in_chunk_order("piece_ids")).alias("piece_ids")
        )
        return merged.select(
            "row", "piece_ids", explode(sequence(lit(1), "count"))
        ).drop("col")


def _collect_in_chunk_order(col_name: str) -> Column:
    return sort_array(collect_list(struct("chunk", col_name)))[col_name]


def _encode_texts(model: bytes, and_decode: bool, texts: pa.Array) -> Arrays:
    ids = lattice_of(model).encode(texts.fill_null(""))
    ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
    if not and_decode:
        return [ids]
    return ids, pa.concat_arrays(
        _decode_ids(model, *batch.columns)[0]
        for batch in slice_batches([pa.record_batch([ids], ["ids"])])
    )


def _split_overlapping_chunks(size: int, margin: int, texts: pa.Array) -> Arrays:
    """Split each text into chunks, with enough overlap to include any piece that crosses a boundary."""

    def split_text(text: str) -> list[str]:
        return [
            text[max(start - margin, 0) : start + size + margin]
            for start in range(0, len(text), size)
        ]

    return [[split_text(text) for text in texts.to_pylist()]]


def _boundary_states(
    lattice: Lattice, window: str, boundary: int
) -> list[tuple[int, int]]:
    """Return all piece spans covering the character before `boundary`. Both adjacent chunks get the same states."""
    return [
        (start, end)
        for start in range(max(boundary - lattice.longest_piece, 0), boundary)
        for end in range(boundary, min(start + lattice.longest_piece, len(window)) + 1)
        if lattice.is_piece(window[start:end])
    ]


def _condense_window(
    lattice: Lattice, window: str, start: int, end: int | None
) -> tuple[str, int, int]:
    """Return a shorter window with the same transfer matrix up to a constant, and the chunk's offsets within it.

    All paths agree between the chunk's first and last cut points, so that span is replaced with a separator.
    A separator is also added at the start and end of the text to give each a single state.
    """
    if end is None:
        window, end = window + _SEPARATOR, len(window) + 1
    if not start:
        window = _SEPARATOR + window
        start = 1
        end = end + 1
    data = window[start:end].encode()
    cut_points = np.flatnonzero(lattice.cuts(np.frombuffer(data, np.uint8))) + 1
    if len(cut_points) < 2:
        return window, start, end
    chunk = (
        data[: cut_points[0]].decode() + _SEPARATOR + data[cut_points[-1] :].decode()
    )
    return window[:start] + chunk + window[end:], start, start + len(chunk)


def _transfers(
    model: bytes, windows: pa.Array, starts: pa.Array, ends: pa.Array
) -> Arrays:
    """Compute each chunk's sparse transfer matrix and how far each exit state extends into the next chunk."""
    lattice = lattice_of(model)
    chunks = list(
        map(
            partial(_condense_window, lattice),
            windows.to_pylist(),
            starts.to_pylist(),
            ends.to_pylist(),
        )
    )
    transfers, runs = {}, []
    for window, start, end in dict.fromkeys(chunks):
        entries, exits = _boundary_states(lattice, window, start), np.array(
            _boundary_states(lattice, window, end)
        )
        transfer = {
            "n_entries": len(entries),
            "overhangs": exits[:, 1] - end,
            "cells": [],
            "scores": [],
        }
        transfers[window, start, end] = transfer
        runs += [
            (window[i:], j - i, exits - i, row, transfer)
            for row, (i, j) in enumerate(entries)
        ]

    texts = pa.array([run[0] for run in runs])
    first_sizes = pa.array([run[1] for run in runs])
    pending_runs = iter(runs)
    for batch in slice_batches(
        [pa.record_batch([texts, first_sizes], ["text", "first_size"])],
        ARROW_BATCH_BYTES,
    ):
        paths = lattice.forward(batch["text"], batch["first_size"].to_numpy())
        for offset, (_, first_size, exits, row, transfer) in zip(
            paths.offsets[:-1], pending_runs, strict=False
        ):
            last_idx = offset + exits[:, 1] - 1
            reachable = np.flatnonzero(
                (paths.score[last_idx] > -np.inf)
                & (paths.size[last_idx] == exits[:, 1] - exits[:, 0])
            )
            transfer["cells"] += (row * len(exits) + reachable).tolist()
            # Subtract the score of the first piece, which belongs to the previous chunk.
            transfer["scores"] += (
                paths.score[last_idx[reachable]] - paths.score[offset + first_size - 1]
            ).tolist()
    return [[transfers[chunk] for chunk in chunks]]


def _scan(documents: pa.ListArray) -> Arrays:
    """Find each document's best path and return how far its pieces extend past each chunk's start and end."""

    def to_dense_matrix(transfer: dict) -> np.ndarray:
        dense = np.full((transfer["n_entries"], len(transfer["overhangs"])), -np.inf)
        dense.flat[transfer["cells"]] = transfer["scores"]
        return dense

    def compute_overhangs(transfers: list[dict]) -> list[tuple[int, int, int]]:
        states = find_best_state_path(
            [to_dense_matrix(transfer) for transfer in transfers]
        )[1:]
        end_overhangs = [
            transfer["overhangs"][state]
            for transfer, state in zip(transfers, states, strict=True)
        ]
        return [
            (chunk, *overhangs)
            for chunk, overhangs in enumerate(pairwise([0, *end_overhangs]))
        ]

    return [[compute_overhangs(document.as_py()) for document in documents]]


def _decode_ids(model: bytes, id_lists: pa.ListArray) -> Arrays:
    lattice = lattice_of(model)
    surfaces = lattice.surfaces
    unk_id = lattice.processor.unk_id()
    ids = id_lists.flatten().fill_null(unk_id).to_numpy()
    vocab_size = len(surfaces) // 2
    ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    nonempty_idx = np.flatnonzero((pc.binary_length(surfaces).to_numpy() > 0)[ids])
    first_nonempty = np.unique(np.searchsorted(nonempty_idx, offsets))[:-1]
    ids[nonempty_idx[first_nonempty]] += vocab_size
    pieces = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), surfaces.take(ids), mask=id_lists.is_null()
    )
    return [pc.binary_join(pieces, b"")]
