"""Viterbi decoding for sequence labelling with a constant penalty for switching labels."""

import numpy as np

_LANE_STEPS = 128


def decode_spans(
    scores: np.ndarray, lengths: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first step, last step and label of each span in the highest-scoring label paths, in order.

    ``scores`` is an integer matrix of shape (labels, steps) covering concatenated sequences of the given lengths.
    Ties prefer the current label, then the smallest label.
    """
    sequence_ends = np.cumsum(lengths)[lengths > 0]
    is_sequence_start = np.zeros(scores.shape[1], bool)
    is_sequence_start[sequence_ends - lengths[lengths > 0]] = True
    relative_scores = _forward_pass(scores, is_sequence_start, penalty)

    # A path switches into a label when that label trailed the best by more than the penalty at the previous step.
    is_span_start = is_sequence_start | (np.roll(relative_scores, 1, axis=1) < -penalty)
    span_starts = np.maximum.accumulate(
        is_span_start * np.arange(len(is_sequence_start), dtype=np.int32), axis=1
    )
    spans = [np.empty((3, 0), np.int64)]
    last = sequence_ends - 1
    while last.size:
        label = relative_scores[:, last].argmax(axis=0)
        first = span_starts[label, last]
        spans.append(np.stack([first, last, label]))
        last = first[~is_sequence_start[first]] - 1
    all_spans = np.concatenate(spans, axis=1)
    first, last, label = all_spans[:, np.argsort(all_spans[0])]
    return first, last, label


def _forward_pass(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, for every step and label, the score of the best path ending in that label relative to the overall best.

    Steps are split into fixed-size chunks (lanes) that are processed together as vectors. A lane is recomputed whenever
    the final state of the previous lane changes. This converges to the sequential result, usually in two iterations,
    because earlier steps quickly stop affecting the state.
    """
    num_labels, num_steps = scores.shape
    padding = -num_steps % _LANE_STEPS
    scores_by_step = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, -1, _LANE_STEPS)
        .transpose(2, 0, 1)
    )
    floors = (
        np.where(np.pad(is_sequence_start, (0, padding)), 0, -penalty)
        .astype(scores.dtype)
        .reshape(-1, _LANE_STEPS)
        .T
    )
    relative_scores = np.empty(scores_by_step.shape, scores.dtype)
    initial_states = np.zeros(scores_by_step.shape[1:], scores.dtype)
    stale_lanes = np.arange(initial_states.shape[1])
    while stale_lanes.size:
        state = initial_states[:, stale_lanes]
        lane_scores = scores_by_step.take(stale_lanes, axis=2)
        for step_scores, floor in zip(lane_scores, floors.take(stale_lanes, axis=1)):
            step_scores += np.maximum(state, floor)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        relative_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = (
            np.flatnonzero(
                (relative_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = relative_scores[-1, :, :-1]
    return relative_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_steps]
