"""Samples segmentations from the lattice of a SentencePiece vocabulary (Kudo, ACL 2018).

Text is split at every boundary that no piece can span, producing *words* with independent lattices.
Forward filtering runs once per distinct word and backward sampling once per occurrence. Both passes
are vectorised across words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
    slice_by_size,
)

# Spans with no natural boundary are split at this length to limit the number of steps per pass.
MAX_WORD_BYTES = 512
BYTES_PER_LATTICE = 1 << 20
# Low enough that byte fallback is used only where no regular piece matches.
BYTE_LOG_WEIGHT = -1000.0
PROBABILITY_SCALE = 1 << 30


@dataclass(frozen=True)
class _Lattice:
    """The incoming edges (pieces) of each node, where node `offsets[w] + n` follows byte n of word w.

    A node's edges start at `first_edge`, and their `cumulative` probabilities end at `PROBABILITY_SCALE`.
    """

    offsets: np.ndarray
    first_edge: np.ndarray
    piece: np.ndarray
    cumulative: np.ndarray


class PieceSampler:
    """Samples segmentations from a SentencePiece model with byte fallback.

    A segmentation is sampled in proportion to its probability raised to `alpha`: 0 samples uniformly, and a
    large value selects the most likely one. Unigram scores are log probabilities. BPE scores are merge
    ranks, so BPE probabilities are derived from piece order using Zipf's law. Text is not normalised.
    """

    def __init__(self, model_file: str, alpha: float = 0.5):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"Lossless encoding needs a model with byte fallback: {model_file}"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        id_to_bytes = {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        id_to_bytes |= {
            i: model.id_to_piece(i).replace("▁", " ").encode() for i in regular_ids
        }
        self.spellings = pa.array([id_to_bytes.get(i, b"") for i in ids], pa.binary())
        self.lengths = np.array([len(id_to_bytes.get(i, b"")) for i in ids])

        scores = np.array([model.get_score(i) for i in regular_ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.log_weights = np.full(len(ids), BYTE_LOG_WEIGHT * max(1.0, alpha))
        self.log_weights[regular_ids] = alpha * scores

        # Build a trie that maps the key `256 * parent + byte` to the child node; the root is -1.
        nodes: dict[int, int] = {}
        node_to_piece: dict[int, int] = {}
        self._is_cut = np.ones(256 * 256, bool)
        for i, piece_bytes in id_to_bytes.items():
            node = -1
            for byte in piece_bytes:
                node = nodes.setdefault(256 * node + byte, len(nodes))
            node_to_piece[node] = i
            self._is_cut[
                [
                    256 * left + right
                    for left, right in zip(piece_bytes, piece_bytes[1:])
                ]
            ] = False
        self._trie = pd.Index(list(nodes))
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(nodes))], np.int32
        )

    def encode(self, texts: Sequence[bytes], seeds: np.ndarray) -> pa.ListArray:
        """Sample piece ids for each text. The result depends only on the text and its unsigned 64-bit seed."""
        prefixed = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        bounds = self._cuts(data, offsets)
        # Adding `GOLDEN_GAMMA` times a position gives a counter that is independent of the text's offset in `data`.
        counters = np.repeat(
            seeds - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA,
            np.diff(np.searchsorted(bounds, offsets)),
        )
        piece_by_end = np.full(len(data), -1, np.int32)
        for chunk in slice_by_size(np.diff(bounds), BYTES_PER_LATTICE):
            self._sample_backward(
                data,
                bounds[chunk.start : chunk.stop + 1],
                counters[chunk],
                piece_by_end,
            )
        ends = np.flatnonzero(piece_by_end >= 0)
        return to_list_array(
            piece_by_end[ends], np.diff(np.searchsorted(ends, offsets))
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to text. Control pieces, null ids and null lists decode to empty bytes."""
        pieces = to_list_array(
            self.spellings.take(ids.flatten()).fill_null(b""),
            ids.value_lengths().fill_null(0),
        )
        return [
            text.removeprefix(b" ") for text in pc.binary_join(pieces, b"").to_pylist()
        ]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        for word_idx in np.flatnonzero(np.diff(bounds) > MAX_WORD_BYTES):
            start, end = bounds[word_idx : word_idx + 2]
            char_starts = np.flatnonzero(data[start:end] & 0xC0 != 0x80)
            is_boundary[
                start + char_starts[find_run_starts(char_starts // MAX_WORD_BYTES)]
            ] = True
        return np.flatnonzero(is_boundary)

    def _filter_forward(self, words: pa.LargeBinaryArray) -> _Lattice:
        """Sum the weights of all paths to each node, and normalise its incoming edge weights to probabilities."""
        offsets, data = (
            np.frombuffer(*pair)
            for pair in zip(words.buffers()[1:], (np.int64, np.uint8))
        )
        offsets = offsets[: len(words) + 1]
        is_last = np.zeros(offsets[-1], bool)
        is_last[offsets[1:] - 1] = True
        log_sums = np.full(offsets[-1], -np.inf)
        first_edge = np.empty(offsets[-1], np.int32)
        pieces, cumulative, edge_count = [], [], 0

        # Each partial match tracks the `node` to read next, its trie `state` and the log weight at its start.
        node = offsets[:-1]
        state = np.full(len(words), -1)
        start_log_weights = np.zeros(len(words))
        while len(node):
            state = self._trie.get_indexer(256 * state + data[node])
            piece = np.where(state >= 0, self._piece_at[state], -1)
            edges = np.flatnonzero(piece >= 0)
            edges = edges[np.argsort(node[edges], kind="stable")]
            piece, ends = piece[edges], node[edges]
            log_weights = start_log_weights[edges] + self.log_weights[piece]
            np.maximum.at(log_sums, ends, log_weights)
            # Integer sums are exact, so a word's probabilities do not depend on the preceding words.
            prefix_sums = lengths_to_offsets(
                (np.exp(log_weights - log_sums[ends]) * PROBABILITY_SCALE).astype(
                    np.int64
                )
            )
            bounds = np.append(find_run_starts(ends), len(ends))
            reached = ends[bounds[:-1]]
            totals = np.diff(prefix_sums[bounds])
            in_degrees = np.diff(bounds)
            log_sums[reached] += np.log(totals / PROBABILITY_SCALE)
            first_edge[reached] = edge_count + bounds[:-1]
            cdf = (
                prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], in_degrees)
            ) / np.repeat(totals, in_degrees)
            pieces.append(piece)
            cumulative.append((cdf * PROBABILITY_SCALE).astype(np.int32))
            edge_count += len(piece)

            active = np.flatnonzero((state >= 0) & ~is_last[node])
            reached = reached[~is_last[reached]]
            node = np.concatenate([node[active], reached]) + 1
            state = np.concatenate([state[active], np.full(len(reached), -1)])
            start_log_weights = np.concatenate(
                [start_log_weights[active], log_sums[reached]]
            )
        return _Lattice(
            offsets, first_edge, np.concatenate(pieces), np.concatenate(cumulative)
        )

    def _sample_backward(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        counters: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Sample pieces right to left for the words between `bounds`, writing each id to `out` at its last byte."""
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        encoded = words.dictionary_encode()
        lattice = self._filter_forward(encoded.dictionary)
        node, position, remaining = (
            lattice.offsets[1:].take(encoded.indices) - 1,
            bounds[1:] - 1,
            np.diff(bounds),
        )
        while len(node):
            draws = (
                splitmix64(counters + position.view(np.uint64) * GOLDEN_GAMMA)
                & PROBABILITY_SCALE - 1
            ).astype(np.int32)
            edge = lattice.first_edge.take(node)
            pending = np.flatnonzero(lattice.cumulative.take(edge) <= draws)
            while len(pending):
                edge[pending] += 1
                pending = pending[
                    lattice.cumulative.take(edge[pending]) <= draws[pending]
                ]
            piece = out[position] = lattice.piece.take(edge)
            length = self.lengths.take(piece)
            active = np.flatnonzero(remaining > length)
            node, position, remaining = (
                (values - length).take(active) for values in (node, position, remaining)
            )
            counters = counters.take(active)
