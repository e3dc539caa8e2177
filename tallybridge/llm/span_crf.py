"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the tokens of a line.

A labelling segments a line into entities of up to `MAX_SPAN_TOKENS` tokens and single non-entity tokens. Its score
is the sum of its entities' feature weights, plus a transition weight for each pair of directly adjacent entities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallybridge.llm.span_features import MAX_SPAN_TOKENS, TokenizedLines, Segments
from tallybridge.llm.span_patterns import Span

# A line of text and its annotated entity spans.
Example = tuple[str, Sequence[Span]]

_LINES_PER_STEP = 32

# A feature that occurs in no annotated entity gets a weight only if it appears in at least this many mini-batches.
_MIN_STEPS = 8


@dataclass(frozen=True)
class SpanModel:
    """A trained semi-Markov CRF.

    `weights` has one column per entity kind and one row per entry in `features`, plus a final row of zeros for
    unknown features. Candidates must match one of the `outlines` (token class patterns) of the annotated entities;
    their position and context are scored by the weights alone. `n_unlearned` counts the annotations that were
    skipped because they were not valid candidates.
    """

    kinds: Sequence[str]
    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray
    outlines: np.ndarray
    n_unlearned: int

    def scores(self, segments: Segments) -> np.ndarray:
        """Return the score of each segment for each entity kind."""
        return sum(
            self.weights.take(self.features.get_indexer(feature), axis=0)
            for feature in segments.features.T
        )

    def decode(self, lines: TokenizedLines) -> list[list[Span]]:
        """Return the entities in each line's highest-scoring labelling, using segment-level Viterbi decoding."""
        # Prune entities that cannot outscore leaving their tokens unlabelled, even with the best transitions.
        prune_threshold = -2 * self.transitions.max(initial=0)
        entities = []
        for segments in lines.candidates(self.outlines):
            scores = self.scores(segments)
            idx, kinds = np.nonzero(scores > prune_threshold)
            entities += zip(
                *(
                    a.tolist()
                    for a in (
                        segments.stops[idx],
                        segments.firsts[idx],
                        kinds,
                        scores[idx, kinds],
                    )
                )
            )
        spans_by_line = [[] for _ in lines.patterned]
        for stop, first, kind in viterbi_decode(entities, self.transitions):
            span = Span(
                self.kinds[kind], int(lines.starts[first]), int(lines.ends[stop - 1])
            )
            spans_by_line[lines.owners[first]].append(span)
        return spans_by_line


def viterbi_decode(
    entities: Sequence[tuple], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the best-scoring path through (stop, first, kind, score) entities, as (stop, first, kind) tuples."""
    entities_by_start, states_by_stop = {}, {}
    for entity in entities:
        entities_by_start.setdefault(entity[1], []).append(entity)
        states_by_stop[entity[0]] = {}
    # A state is (score, last entity, backpointer). `best_state` is the best one to extend without a transition weight.
    best_state = (0.0, None, None)
    for pos in sorted(entities_by_start.keys() | states_by_stop.keys()):
        adjacent = states_by_stop.pop(pos, {})
        for stop, first, kind, score in entities_by_start.get(pos, ()):
            predecessors = [
                (state[0] + transitions[prev_kind, kind], state)
                for prev_kind, state in adjacent.items()
            ]
            prefix_score, prev_state = max(
                [(best_state[0], best_state), *predecessors], key=_score
            )
            if (
                kind not in states_by_stop[stop]
                or prefix_score + score > states_by_stop[stop][kind][0]
            ):
                states_by_stop[stop][kind] = (
                    prefix_score + score,
                    (stop, first, kind),
                    prev_state,
                )
        best_state = max([best_state, *adjacent.values()], key=_score)
    path = []
    while best_state[1]:
        _, entity, best_state = best_state
        path.append(entity)
    return path[::-1]


def _score(state: tuple) -> float:
    return state[0]


def train(
    examples: Sequence[Example], n_epochs: int = 3, learning_rate: float = 0.5
) -> SpanModel:
    """Train a model by maximising the conditional likelihood of the annotated lines with AdaGrad.

    Spans are skipped if they exceed `MAX_SPAN_TOKENS` tokens, contain no complete token, or start or end inside a
    regex-matched span. The model reports the number of skipped spans in `n_unlearned`.
    """
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    by_length = sorted(examples, key=lambda example: len(example[0]))
    chunks = [
        by_length[i : i + _LINES_PER_STEP]
        for i in range(0, len(by_length), _LINES_PER_STEP)
    ]
    outlines = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *map(_get_annotated_outlines, chunks)])
    )
    batches = [_Batch(chunk, kinds, outlines) for chunk in chunks]
    n_unlearned = sum(len(spans) for _, spans in examples) - sum(
        len(batch.entities) for batch in batches
    )
    features = _select_supported_features(batches)
    weights = np.zeros((len(features) + 1, len(kinds)))
    transitions = np.zeros((len(kinds), len(kinds)))
    weight_accum = np.full_like(weights, 0.01)
    transition_accum = np.full_like(transitions, 0.01)
    shuffle = np.random.default_rng(0).permutation
    for batch_idx in (i for _ in range(n_epochs) for i in shuffle(len(batches))):
        rows = features.get_indexer(batches[batch_idx].features)
        weight_grad, transition_grad = batches[batch_idx].gradients(
            weights[rows], transitions
        )
        weight_accum[rows] += weight_grad**2
        transition_accum += transition_grad**2
        weights[rows] += learning_rate * weight_grad / np.sqrt(weight_accum[rows])
        weights[-1] = 0
        transitions += learning_rate * transition_grad / np.sqrt(transition_accum)
    return SpanModel(
        kinds, features, weights.astype(np.float32), transitions, outlines, n_unlearned
    )


def _get_annotated_outlines(examples: Sequence[Example]) -> np.ndarray:
    lines = TokenizedLines([text for text, _ in examples])
    ranges = [
        lines.tokens_within(i, span.start, span.end)
        for i, (_, spans) in enumerate(examples)
        for span in spans
    ]
    firsts, stops = np.array(ranges, np.int64).reshape(-1, 2).T
    return lines.outlines(firsts, stops)[lines.can_be_entities(firsts, stops)]


def _select_supported_features(batches: Sequence["_Batch"]) -> pd.Index:
    empty = np.zeros(0, np.uint64)
    hashes, n_batches = np.unique(
        np.concatenate([empty, *(batch.features for batch in batches)]),
        return_counts=True,
    )
    annotated = (
        batch.features[batch.numbers[:, candidate]]
        for batch in batches
        for candidate, _ in batch.entities
    )
    return pd.Index(
        np.unique(np.concatenate([hashes[n_batches >= _MIN_STEPS], *annotated]))
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginal entity probabilities and expected transition counts with the forward-backward algorithm.

    `scores` is indexed by (first token, length - 1, line, kind) and is -inf where there is no candidate.
    """
    n_tokens, max_length, n_lines, n_kinds = scores.shape
    # Append an "outside" label for non-entity tokens.
    exp_transitions = np.exp(np.pad(transitions, (0, 1)))
    scores = np.pad(scores, [(0, 0)] * 3 + [(0, 1)], constant_values=-np.inf)
    scores[:, 0, :, -1] = 0
    fwd_end, fwd_start, bwd_end, bwd_start = np.full(
        (4, n_tokens + max_length + 1, n_lines, n_kinds + 1), -np.inf
    )
    fwd_end[0, :, -1], bwd_end[n_tokens] = 0, 0
    for pos in range(n_tokens):
        fwd_start[pos] = _log_matmul(fwd_end[pos], exp_transitions)
        offsets = np.arange(min(pos + 1, max_length))
        fwd_end[pos + 1] = _logsumexp(
            fwd_start[pos - offsets] + scores[pos - offsets, offsets]
        )
    for pos in reversed(range(n_tokens)):
        scores[pos] += bwd_end[pos + 1 : pos + 1 + max_length]
        bwd_start[pos] = _logsumexp(scores[pos])
        bwd_end[pos] = _log_matmul(bwd_start[pos], exp_transitions.T)
    log_z = bwd_end[0, :, -1:]
    entity_probs = np.exp(scores + (fwd_start[:n_tokens] - log_z)[:, None])[..., :-1]
    pair_probs = np.exp(
        (fwd_end[:n_tokens] - log_z)[..., :-1, None]
        + bwd_start[:n_tokens, :, None, :-1]
        + transitions
    )
    return entity_probs, pair_probs.sum(axis=(0, 1))


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    max_values = log_values.max(axis=0, initial=-1e300)
    with np.errstate(divide="ignore"):
        return max_values + np.log(np.exp(log_values - max_values).sum(axis=0))


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    max_values = log_values.max(axis=1, keepdims=True)
    return max_values + np.log(np.exp(log_values - max_values) @ matrix)


class _Batch:
    """A training mini-batch: the candidate segments of annotated lines, with their gold entities and transitions."""

    def __init__(
        self, examples: Sequence[Example], kinds: Sequence[str], outlines: np.ndarray
    ) -> None:
        lines = TokenizedLines([text for text, _ in examples])
        firsts, stops, hashes = map(np.concatenate, zip(*lines.candidates(outlines)))
        feature_ids, self.features = pd.factorize(hashes.T.ravel())
        self.numbers = feature_ids.astype(
            np.min_scalar_type(len(self.features))
        ).reshape(hashes.T.shape)
        line_ids = lines.owners[firsts]
        self.cells = firsts - lines.bounds[line_ids], stops - firsts - 1, line_ids
        self.shape = (
            np.diff(lines.bounds).max(),
            MAX_SPAN_TOKENS,
            len(examples),
            len(kinds),
        )

        self.entities = []
        self.pairs = np.zeros((len(kinds), len(kinds)))
        kind_by_stop = {}
        for line_idx, (_, spans) in enumerate(examples):
            for span in sorted(spans, key=lambda span: span.start):
                (first, stop), kind = lines.tokens_within(
                    line_idx, span.start, span.end
                ), kinds.index(span.kind)
                for candidate in np.flatnonzero((firsts == first) & (stops == stop)):
                    self.entities.append((candidate, kind))
                    kind_by_stop[stop] = kind
                    if first in kind_by_stop:
                        self.pairs[kind_by_stop[first], kind] += 1

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (observed minus expected counts) for the batch's `features` and the transitions."""
        scores = np.full(self.shape, -np.inf)
        scores[self.cells] = sum(weights[feature_ids] for feature_ids in self.numbers)
        entity_probs, expected_transitions = compute_marginals(scores, transitions)
        residuals = -entity_probs[self.cells]
        for entity in self.entities:
            residuals[entity] += 1
        weight_grad = np.zeros_like(weights)
        for kind, column in enumerate(residuals.T):
            weight_grad[:, kind] = np.bincount(
                self.numbers.ravel(), np.tile(column, len(self.numbers)), len(weights)
            )
        return weight_grad, self.pairs - expected_transitions
