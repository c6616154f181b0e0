"""SentencePiece segmentation as a max-plus (Viterbi) best-path search over a lattice of pieces.

In a unigram model, a piece's weight is its score. A BPE model has no such scores, but a piece sequence is the BPE
encoding of its text if and only if every adjacent pair is unchanged when re-encoded in isolation (Berglund and van
der Merwe, "Formalizing BPE tokenization", 2023). A piece therefore has weight 0 after a valid predecessor and
negative infinity otherwise, so the only finite path is the BPE encoding.
"""

from functools import cached_property, lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from casemart.llm.batches import flat, to_list_array, lengths_to_offsets
from casemart.llm.words import GOLDEN_GAMMA

SPACE_MARK = "▁"

_CODE_POINT_BITS = 21
_PAIR_CACHE_BITS = 21


class ViterbiPaths(NamedTuple):
    """The best path ending at each character in a batch of texts: its score, last piece and that piece's length."""

    chars: np.ndarray
    offsets: np.ndarray
    score: np.ndarray
    piece: np.ndarray
    size: np.ndarray


class Lattice:
    """A model's segmentation lattice. Input texts must use plain spaces and include the model's leading space."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        masks = (
            processor.is_byte(ids),
            processor.is_control(ids),
            processor.is_unknown(ids),
            processor.is_unused(ids),
        )
        # Reserve an extra id for out-of-vocabulary characters, which are encoded with byte fallback.
        self._other = len(ids)
        self._texts = [
            "" if any(special_flags) else piece.replace(SPACE_MARK, " ")
            for piece, *special_flags in zip(
                processor.id_to_piece(ids), *masks, strict=True
            )
        ] + [""]
        scores = processor.get_score(ids)
        self._score_of = {
            text: score
            for text, score in zip(self._texts, scores, strict=False)
            if text
        }
        self._unigram_scores = (
            np.array([*scores, min(scores) - 10]) if _is_unigram(processor) else None
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.longest_piece = max(map(len, self._texts))
        self.prefix = " " if processor.normalize("a") == f"{SPACE_MARK}a" else ""

        prefixes = [
            "",
            *sorted({text[: n + 1] for text in self._texts for n in range(len(text))}),
        ]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [
                node_ids[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._piece_at = np.full(len(prefixes), self._other, np.int32)
        self._piece_at[[node_ids[text] for text in self._texts]] = range(
            len(self._texts)
        )

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for prev_byte, next_byte in {
            pair for text in self._texts for pair in pairwise(text.encode())
        }:
            self._may_cut[prev_byte, next_byte] = False
        self._cached_pairs = np.full(1 << _PAIR_CACHE_BITS, -1)
        # Without this second-level cache, pairs that collide in `_cached_pairs` would be re-merged in every batch.
        self._may_follow = lru_cache(maxsize=1 << 16)(self._survive_merging)

    def is_piece(self, text: str) -> bool:
        """Check whether `text` is a single lattice edge: one character or a vocabulary piece."""
        return len(text) == 1 or text in self._score_of

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag safe split points: for each UTF-8 byte after the first, true if no piece spans the boundary before it."""
        return self._may_cut.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as piece ids, splitting at safe boundaries and encoding each distinct segment only once."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = _concat_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1], is_start[text_offsets] = self.cuts(data), True
        starts = np.flatnonzero(is_start)
        segments = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        ids, offsets = flat(
            self.backtrace(self.forward(segments.dictionary)).take(segments.indices)
        )
        return to_list_array(ids, offsets[np.searchsorted(starts, text_offsets)])

    @cached_property
    def surfaces(self) -> pa.BinaryArray:
        """The decoded bytes of every id, followed by the same entries without the model's leading space."""
        special_surfaces = {
            int(piece): bytes([byte]) for byte, piece in enumerate(self._byte_ids)
        }
        special_surfaces[self.processor.unk_id()] = self.processor.decode(
            [self.processor.unk_id()]
        ).encode()
        return pa.array(
            special_surfaces.get(piece) or text.removeprefix(prefix).encode()
            for prefix in ("", self.prefix)
            for piece, text in enumerate(self._texts[:-1])
        )

    def forward(
        self, texts: pa.Array, first_piece_sizes: np.ndarray | None = None
    ) -> ViterbiPaths:
        """Run a batched Viterbi forward pass, one character per step, optionally fixing each first piece's length."""
        chars = np.frombuffer(
            _concat_bytes(texts).tobytes().decode().encode("utf-32-le"), np.int32
        )
        lengths = pc.utf8_length(texts).to_numpy()
        offsets = lengths_to_offsets(lengths)
        score = np.full(len(chars), -np.inf)
        piece = np.zeros(len(chars), np.int32)
        size = np.ones(len(chars), np.int16)

        # Each match is a piece prefix that begins at `start`, ends at character `pos` and maps to a trie `node`.
        active, match_text, start, node = (
            np.arange(len(texts)),
            *(np.zeros(0, np.int64),) * 3,
        )
        for step in range(lengths.max(initial=0)):
            active = active[lengths[active] > step]
            reachable = (
                active[score[offsets[active] + step - 1] > -np.inf] if step else active
            )
            match_text = np.concatenate([match_text, reachable])
            start = np.concatenate([start, np.full(len(reachable), step)])
            pos = offsets[match_text] + step
            node = (
                np.concatenate([node << _CODE_POINT_BITS, np.zeros_like(reachable)])
                | chars[pos]
            )
            node = self._trie.get_indexer(node) + 1

            is_complete = (self._piece_at[node] != self._other) | (start == step)
            if first_piece_sizes is not None:
                is_complete &= (start > 0) | (first_piece_sizes[match_text] == step + 1)
            edges = np.flatnonzero(is_complete)[::-1]
            end = pos[edges]
            edge_piece = self._piece_at[node[edges]]
            edge_size = step + 1 - start[edges]
            is_first = edge_size > step
            prev_end = end - edge_size
            path_score = self._weights(
                np.where(is_first, self._other, piece[prev_end]), edge_piece
            )
            path_score += np.where(is_first, 0, score[prev_end])
            np.maximum.at(score, end, path_score)
            best = np.flatnonzero((path_score == score[end]) & (path_score > -np.inf))
            piece[end[best]], size[end[best]] = edge_piece[best], edge_size[best]

            open_matches = np.flatnonzero((node > 0) & (lengths[match_text] > step + 1))
            match_text = match_text[open_matches]
            start = start[open_matches]
            node = node[open_matches]
        return ViterbiPaths(chars, offsets, score, piece, size)

    def backtrace(self, paths: ViterbiPaths) -> pa.ListArray:
        """Backtrack along each text's best path and return its piece ids."""
        n_ids = np.zeros(len(paths.chars), np.int8)
        pos = paths.offsets[1:] - 1
        start = paths.offsets[:-1]
        while (is_active := pos >= start).any():
            pos, start = pos[is_active], start[is_active]
            n_ids[pos] = 1
            pos = pos - paths.size[pos]
        is_oov = (n_ids > 0) & (paths.piece == self._other)
        oov = paths.chars[is_oov]
        n_ids[is_oov] = np.searchsorted([0, 0x80, 0x800, 0x10000], oov, "right")
        ids = np.repeat(paths.piece, n_ids)
        ids[ids == self._other] = self._byte_ids[
            np.frombuffer(oov.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return to_list_array(ids, lengths_to_offsets(n_ids)[paths.offsets])

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's edge weight given its predecessor. BPE pairs are cached in a fixed-size hash table."""
        if self._unigram_scores is not None:
            return self._unigram_scores[pieces]
        pairs = prev_pieces.astype(np.int64) * len(self._texts) + pieces
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> (64 - _PAIR_CACHE_BITS)).view(
            np.int64
        )
        entries = self._cached_pairs[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            is_valid = [
                self._may_follow(*divmod(pair, len(self._texts)))
                for pair in new_pairs.tolist()
            ]
            self._cached_pairs[slots[cache_misses]] = entries[cache_misses] = (
                new_pairs << 1 | is_valid
            )[inverse]
        return np.where(entries & 1, 0.0, -np.inf)

    def _survive_merging(self, left_id: int, right_id: int) -> bool:
        """Check whether BPE merging (highest score first, then leftmost) rebuilds both pieces from their characters."""
        expected = [
            text for text in (self._texts[left_id], self._texts[right_id]) if text
        ]
        symbols = list("".join(expected))
        while True:
            scores = [
                self._score_of.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores, default=-np.inf)) == -np.inf:
                return symbols == expected
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


@lru_cache(maxsize=2)
def lattice_of(model: bytes) -> Lattice:
    """Return the lattice for a serialized model, cached per process."""
    return Lattice(model)


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring (max replaces +, + replaces *). The product is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_state_path(matrices: list[np.ndarray]) -> list[int]:
    """Return the states before, between and after the transfer matrices on the best path from state 0 to state 0.

    Adjacent matrices are multiplied in a tree reduction. Backtracking recovers each product's middle state from its
    start and end states.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    states = [0]
    for pair, end in zip(
        pairs,
        find_best_state_path([reduce(max_plus, pair) for pair in pairs])[1:],
        strict=True,
    ):
        if len(pair) == 2:
            states.append(int(np.argmax(pair[0][states[-1]] + pair[1][:, end])))
        states.append(end)
    return states


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by attempting n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _concat_bytes(texts: pa.Array) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)
