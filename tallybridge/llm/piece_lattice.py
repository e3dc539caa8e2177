"""Lattice of all possible segmentations of a batch of texts, with a transition probability for each edge.

Every path passes through the same node wherever no piece spans two adjacent bytes, such as before each word. A
text's lattice is therefore a chain of independent segments, and each distinct segment is built only once.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallybridge.llm import arrays
from tallybridge.llm.piece_vocabulary import Vocabulary

# Log probabilities are quantized to multiples of this unit, so that their sums do not depend on how texts are batched.
LOG_UNIT = 2.0**-24

# Segments are built in chunks of this many bytes, so that their edges fit in the CPU cache.
_BUILD_CHUNK_BYTES = 1 << 14

_DRAW_BITS = 30
_PIECE_BITS, _LENGTH_BITS = 21, 10


class Edges(NamedTuple):
    """Lattice edges, sorted by source node and then by descending length. A target of -1 marks the end of a segment.

    `log_probs` are conditional on reaching the source. Sampling takes the first edge whose limit exceeds the draw.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    log_probs: np.ndarray
    draw_limits: np.ndarray


class Lattice:
    """Byte-level segmentation lattice for a batch of space-prefixed texts. Text i starts at offset `bounds[i]`.

    Node n's `edges` start at `first_edges[n]`. Segments start at offsets `segment_places` and nodes `segment_nodes`.
    A path's probability is proportional to the product of its piece probabilities raised to the power `alpha`.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, alpha: float) -> None:
        data, bounds = arrays.to_flat_bytes(texts, prefix=b" ")
        empty_text_offsets = bounds[:-1][np.diff(bounds) == 1]
        data = np.delete(data, empty_text_offsets)
        self.bounds = bounds - np.searchsorted(empty_text_offsets, bounds)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = arrays.from_flat_bytes(data, segment_bounds).dictionary_encode()

        graphs, n_nodes = [], 0
        for chunk in list(
            arrays.chunk_slices(
                segments.dictionary, _BUILD_CHUNK_BYTES, _BUILD_CHUNK_BYTES
            )
        ) or [slice(0, 0)]:
            chunk_data, chunk_bounds = arrays.to_flat_bytes(segments.dictionary[chunk])
            graphs.append(
                _build_graph(chunk_data, chunk_bounds, n_nodes, vocabulary, alpha)
            )
            n_nodes += len(chunk_data)
        edges, out_degrees, start_nodes = zip(*graphs)
        self.edges = Edges(*map(np.concatenate, zip(*edges)))
        self.first_edges = arrays.counts_to_bounds(np.concatenate(out_degrees))
        self.segment_places = segment_bounds[:-1]
        self.segment_nodes = np.concatenate(start_nodes).take(
            segments.indices.to_numpy()
        )

    def walk(
        self,
        positions: np.ndarray,
        nodes: np.ndarray,
        seeds: np.ndarray,
        path: np.ndarray,
    ) -> None:
        """Sample edges from each node to the end of its segment, writing each one to `path` at its start position."""
        limits = self.edges.draw_limits
        while len(positions):
            draws = (
                arrays.mix64(seeds + positions.view(np.uint64))
                >> np.uint64(64 - _DRAW_BITS)
            ).astype(np.int32)
            edge_ids = self.first_edges.take(nodes)
            pending = np.flatnonzero(draws >= limits.take(edge_ids))
            while len(pending):
                edge_ids[pending] = next_edge_ids = edge_ids.take(pending) + 1
                pending = np.compress(
                    draws.take(pending) >= limits.take(next_edge_ids), pending
                )
            path[positions] = edge_ids
            nodes = self.edges.targets.take(edge_ids)
            positions = positions + self.edges.lengths.take(edge_ids)
            active = np.flatnonzero(nodes >= 0)
            positions = positions.take(active)
            nodes = nodes.take(active)
            seeds = seeds.take(active)


def _build_graph(
    data: np.ndarray,
    bounds: np.ndarray,
    first_node: int,
    vocabulary: Vocabulary,
    alpha: float,
) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Return the edges for a chunk of segments, the out-degree of each node and the start node of each segment."""
    positions = np.arange(len(data))
    remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - positions
    # Number nodes by distance from the end of their segment, so that every edge points to a lower-numbered node.
    node_positions = np.sort(remaining_bytes << 32 | positions) & 0xFFFFFFFF
    nodes = np.empty(len(data) + 1, np.int64)
    nodes[node_positions] = positions
    start_nodes = nodes.take(bounds[:-1]) + first_node

    max_length = (1 << _LENGTH_BITS) - 1
    matches = vocabulary.matches(data, remaining_bytes)
    shifted_nodes = nodes << _LENGTH_BITS + _PIECE_BITS
    keys = np.concatenate(
        [
            shifted_nodes.take(starts) | (ids | (max_length - n) << _PIECE_BITS)
            for n, starts, ids in matches
        ]
    )
    keys.sort()
    sources = keys >> _LENGTH_BITS + _PIECE_BITS
    labels = keys.astype(np.int32)
    pieces = labels & (1 << _PIECE_BITS) - 1
    lengths = max_length - (labels >> _PIECE_BITS & max_length)
    nodes[bounds] = -1
    targets = nodes.take(node_positions.take(sources) + lengths)

    out_degrees = np.bincount(sources)
    first_edges = arrays.counts_to_bounds(out_degrees)
    layer_bounds = arrays.counts_to_bounds(np.bincount(remaining_bytes)[1:])
    log_probs = _normalised(
        alpha * vocabulary.log_probs.take(pieces),
        sources,
        targets,
        layer_bounds,
        first_edges,
    )
    edges = Edges(
        sources.astype(np.int32) + first_node,
        np.where(targets < 0, -1, targets.astype(np.int32) + first_node),
        pieces,
        lengths.astype(np.int16),
        np.rint(log_probs * (1 / LOG_UNIT)).astype(np.float32),
        _sampling_thresholds(log_probs, sources, first_edges),
    )
    return edges, out_degrees, start_nodes


def _normalised(
    scores: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    layer_bounds: np.ndarray,
    first_edges: np.ndarray,
) -> np.ndarray:
    """Return each edge's log probability given its source, running the backward algorithm one node layer at a time."""
    log_totals = np.zeros(layer_bounds[-1] + 1)
    for (start, stop), edge_range in zip(
        pairwise(layer_bounds.tolist()), pairwise(first_edges[layer_bounds].tolist())
    ):
        layer = slice(*edge_range)
        scores[layer] += log_totals.take(targets[layer])
        local_sources = sources[layer] - start
        max_scores = np.full(stop - start, -np.inf)
        np.maximum.at(max_scores, local_sources, scores[layer])
        log_totals[start:stop] = max_scores + np.log(
            np.bincount(
                local_sources, np.exp(scores[layer] - max_scores.take(local_sources))
            )
        )
    return scores - log_totals.take(sources)


def _sampling_thresholds(
    log_probs: np.ndarray, sources: np.ndarray, first_edges: np.ndarray
) -> np.ndarray:
    cumulative_weights = arrays.counts_to_bounds(
        (np.exp(log_probs) * 2.0**_DRAW_BITS).astype(np.int64)
    )
    limits = (
        cumulative_weights[1:] - cumulative_weights.take(first_edges).take(sources)
    ).astype(np.int32)
    # Each node's last edge absorbs the rounding error.
    limits[first_edges[1:] - 1] = 1 << _DRAW_BITS
    return limits
