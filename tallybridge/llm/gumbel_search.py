"""Sample lattice paths without replacement using A* search on Gumbel-perturbed log probabilities.

The top k paths by log probability plus Gumbel noise form a sample without replacement. The noise is sampled
top-down (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019). A hypothesis is the set of
paths sharing a prefix, and its key is their maximum perturbed value. The best child of a hypothesis
inherits its key, so the search extends the best hypothesis directly to the end of the text. Each edge not
taken becomes a new hypothesis, with a Gumbel key truncated to stay below its parent's.

All texts in a lattice are searched as one batch, each with its own agenda (priority queue) and seed.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallybridge.llm import arrays
from tallybridge.llm.piece_lattice import LOG_UNIT, Lattice

# A hypothesis shares the path of sample `parent` up to position `place`, where it branches off along `edge`.
_HYPOTHESIS_DTYPE = np.dtype(
    [("text", "i8"), ("key", "f8"), ("parent", "i8"), ("place", "i8"), ("edge", "i8")]
)

# Upper bound on Gumbel noise generated from a 32-bit uniform value.
_MAX_NOISE = 33 * math.log(2)

_INITIAL_STEPS = 8


class Samples(NamedTuple):
    """One sampled path per entry in `texts`, with its log probability. Path i's `pieces` start at `bounds[i]`."""

    texts: np.ndarray
    pieces: np.ndarray
    bounds: np.ndarray
    log_probs: np.ndarray


def sample_paths(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> Iterator[tuple[Samples, np.ndarray]]:
    """Yield samples 1 to k, each for the texts that have that many paths, with their log inclusion probabilities.

    A path is included if its perturbed value exceeds the (k + 1)-th highest, and always if there are at most k paths.
    """
    search = _SearchState(lattice, seeds, k)
    all_samples = [search.next_sample(sample_idx) for sample_idx in range(k)]
    thresholds = search.lowest_keys(1)
    for samples in all_samples:
        margins = samples.log_probs - thresholds[samples.texts]
        # Below -40, log(1 - exp(-exp(x))) equals x to machine precision.
        yield samples, np.where(
            margins < -40, margins, np.log(-np.expm1(-np.exp(margins.clip(-40, 40))))
        )


class _SearchState:
    """Per-text agendas, sorted by text and descending key, and the paths sampled so far, as an edge per position."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray, k: int) -> None:
        self.lattice = lattice
        self.seeds = seeds
        self.k = k
        self.paths = np.full((k, lattice.bounds[-1]), -1, np.int32)
        self.agenda = np.zeros(len(seeds), _HYPOTHESIS_DTYPE)
        self.agenda["text"], self.agenda["key"] = np.arange(len(seeds)), _gumbel_noise(
            arrays.mix64(seeds)
        )

    def next_sample(self, sample_idx: int) -> Samples:
        """Pop each text's best hypothesis, complete its path, and push the alternatives onto the agenda."""
        lattice = self.lattice
        path = self.paths[sample_idx]
        is_best = arrays.run_start_mask(self.agenda["text"])
        best, self.agenda = self.agenda[is_best], self.agenda[~is_best]
        # Offset the seeds so that adding a position gives a counter starting at the text's own seed.
        seeds = arrays.combine(self.seeds, sample_idx + 1) - lattice.bounds[:-1].astype(
            np.uint64
        )
        prefix_ends = (
            self._follow(best, seeds, path) if sample_idx else lattice.bounds[:-1]
        )

        texts = best["text"]
        start, stop = np.searchsorted(
            lattice.segment_places, (prefix_ends, lattice.bounds[texts + 1])
        )
        pending_segments = arrays.concat_ranges(start, stop - start)
        positions = lattice.segment_places.take(pending_segments)
        nodes = lattice.segment_nodes.take(pending_segments)
        lattice.walk(positions, nodes, np.repeat(seeds[texts], stop - start), path)

        positions = np.flatnonzero(path >= 0)
        edges = path.take(positions).astype(np.int64)
        bounds = np.append(
            np.searchsorted(positions, lattice.bounds[texts]), len(positions)
        )
        cum_log_probs = arrays.counts_to_bounds(
            lattice.edges.log_probs.take(edges).astype(np.int64)
        )
        self._branch(
            sample_idx,
            best,
            seeds,
            positions,
            cum_log_probs,
            bounds,
            np.searchsorted(positions, prefix_ends),
        )
        return Samples(
            texts,
            lattice.edges.pieces.take(edges),
            bounds,
            np.diff(cum_log_probs[bounds]) * LOG_UNIT,
        )

    def lowest_keys(self, beam_size: int) -> np.ndarray:
        """Prune each agenda to its top `beam_size` hypotheses. Return the last one's key, or -inf if it has fewer."""
        sorted_agenda = self.agenda[
            np.lexsort((-self.agenda["key"], self.agenda["text"]))
        ]
        rank = arrays.concat_ranges(1, np.bincount(sorted_agenda["text"]))
        self.agenda, last = (
            sorted_agenda[rank <= beam_size],
            sorted_agenda[rank == beam_size],
        )
        keys = np.full(len(self.seeds), -np.inf)
        keys[last["text"]] = last["key"]
        return keys

    def _follow(
        self, best: np.ndarray, seeds: np.ndarray, path: np.ndarray
    ) -> np.ndarray:
        """Copy each hypothesis's prefix into `path` and complete its last segment. Return the prefix end positions."""
        lattice = self.lattice
        starts = lattice.bounds[best["text"]]
        prefix_positions = arrays.concat_ranges(starts, best["place"] - starts)
        path[prefix_positions] = self.paths[
            np.repeat(best["parent"], best["place"] - starts), prefix_positions
        ]
        path[best["place"]] = best["edge"]
        ends = best["place"] + lattice.edges.lengths[best["edge"]]
        nodes = lattice.edges.targets[best["edge"]]
        is_mid_segment = nodes >= 0
        lattice.walk(
            ends[is_mid_segment],
            nodes[is_mid_segment],
            seeds[best["text"][is_mid_segment]],
            path,
        )
        return ends

    def _branch(
        self,
        sample_idx: int,
        best: np.ndarray,
        seeds: np.ndarray,
        positions: np.ndarray,
        cum_log_probs: np.ndarray,
        bounds: np.ndarray,
        next_steps: np.ndarray,
    ) -> None:
        """Push a hypothesis for each edge that the new paths did not take, from `next_steps` onward.

        A path is expanded only while its prefix log probability plus the maximum noise could still enter the agenda.
        """
        beam_size = self.k - sample_idx
        n_steps = _INITIAL_STEPS
        while True:
            min_keys = self.lowest_keys(beam_size)
            upper_bounds = (
                cum_log_probs[next_steps] - cum_log_probs[bounds[:-1]]
            ) * LOG_UNIT + _MAX_NOISE
            counts = np.minimum(bounds[1:] - next_steps, n_steps) * (
                upper_bounds > min_keys[best["text"]]
            )
            if not counts.any():
                return
            steps = arrays.concat_ranges(next_steps, counts)
            path_idx = arrays.counts_to_group_ids(counts)
            prefix_log_probs = (
                cum_log_probs[steps] - cum_log_probs[bounds[path_idx]]
            ) * LOG_UNIT
            step, edges = self._passed_over(self.paths[sample_idx, positions[steps]])
            pos = positions[steps][step]
            texts = best["text"][path_idx][step]
            parent_keys = best["key"][path_idx][step]

            noise = _gumbel_noise(
                arrays.combine(
                    seeds[texts] + pos.view(np.uint64),
                    self.lattice.edges.lengths[edges],
                )
            )
            untruncated_keys = (
                prefix_log_probs[step]
                + self.lattice.edges.log_probs[edges] * LOG_UNIT
                + noise
            )
            candidates = np.flatnonzero(untruncated_keys > min_keys[texts])
            keys = -np.logaddexp(
                -parent_keys[candidates], -untruncated_keys[candidates]
            )
            fields = (
                texts[candidates],
                keys,
                np.full(len(keys), sample_idx),
                pos[candidates],
                edges[candidates],
            )
            self.agenda = np.concatenate(
                (self.agenda, np.rec.fromarrays(fields, _HYPOTHESIS_DTYPE))
            )
            next_steps = next_steps + counts
            n_steps = n_steps + n_steps // 2

    def _passed_over(self, taken_edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into `taken_edges`, sibling edge) arrays for all other edges leaving the same source nodes."""
        first_edges = self.lattice.first_edges
        nodes = self.lattice.edges.sources.take(taken_edges)
        starts = first_edges.take(nodes)
        n_siblings = first_edges.take(nodes + 1) - starts - 1
        step = arrays.counts_to_group_ids(n_siblings)
        edges = arrays.concat_ranges(starts, n_siblings)
        return step, edges + (edges >= taken_edges[step])


def _gumbel_noise(hashes: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((hashes >> np.uint64(32)) + 0.5) * 2.0**-32))
