"""Passes of a one-layer perceptron over articles spread across a cluster.

Articles are kept as the few telling words that each one holds, in blocks. A
pass lets every task multiply its blocks and adds up their sums, so it costs
little more than reading them. Weights are one array, in the order in which
MLlib's perceptron holds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark import RDD

BLOCK_ROWS = 1000
FEW_TASKS = 64
# The lengths that a step can have.
STEP_LENGTHS = 2.0 ** np.arange(-6, 5)


def block_maker(word_ids: Sequence[int], num_words: int) -> Callable[[Iterable], Iterator[tuple]]:
    """A function from rows (label, tokens, held_out) to blocks (held out, labels, row of each word, its place in ``word_ids``)."""
    place = np.full(num_words, -1, np.int16)
    place[list(word_ids)] = np.arange(len(word_ids))

    def blocks(rows: Iterable) -> Iterator[tuple]:
        for block in batched(rows, BLOCK_ROWS):
            words = place[np.array([r.tokens for r in block])]
            row, at = np.nonzero(words >= 0)
            yield (np.array([r.held_out for r in block]), np.array([r.label for r in block]),
                   row.astype(np.int16), words[row, at])
    return blocks


def _layers(weights: np.ndarray, units: int) -> tuple:
    """Weights and offsets of the hidden layer, then those of the output."""
    hidden, offset, out, out_offset = np.split(weights, np.cumsum([len(weights) - 3 * units - 2, units, 2 * units]))
    return hidden.reshape(-1, units), offset, out.reshape(units, 2), out_offset


def _counts(block: tuple, n_words: int) -> np.ndarray:
    _, labels, row, word = block
    cells = np.bincount(row.astype(np.int64) * n_words + word, minlength=len(labels) * n_words)
    return cells.reshape(len(labels), n_words).astype(float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def _positive(cells: np.ndarray, out: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Probability of class 1 from the output of the hidden cells."""
    return _sigmoid(cells @ (out[:, 1] - out[:, 0]) + offset[1] - offset[0])


def _losses(p: np.ndarray, labels: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-7, 1 - 1e-7)
    return -np.log(np.where(labels > 0, p, 1 - p))


def _sum_over(blocks: RDD, of_block: Callable[[tuple], np.ndarray], size: int) -> np.ndarray:
    # sums of many tasks meet on the executors first
    depth = 1 if blocks.getNumPartitions() <= FEW_TASKS else 2
    return blocks.mapPartitions(lambda part: [sum(map(of_block, part), np.zeros(size))]).treeReduce(np.add, depth)


def gradient(blocks: RDD, weights: np.ndarray, units: int) -> tuple[np.ndarray, float | None]:
    """Gradient of the mean loss of the fitting rows, and the mean loss of the held-out ones (None without any)."""
    def of_block(block: tuple) -> np.ndarray:
        hidden, offset, out, out_offset = _layers(weights, units)
        held_out, labels = block[:2]
        counts = _counts(block, len(hidden))
        cells = _sigmoid(counts @ hidden + offset)
        p = _positive(cells, out, out_offset)
        wrong = np.where(held_out, 0.0, p - labels)[:, None] * [-1.0, 1.0]
        back = wrong @ out.T * cells * (1 - cells)
        return np.concatenate([(counts.T @ back).ravel(), back.sum(0), (cells.T @ wrong).ravel(), wrong.sum(0),
                               [(~held_out).sum(), held_out.sum(), _losses(p, labels)[held_out].sum()]])

    total = _sum_over(blocks, of_block, len(weights) + 3)
    n, n_held_out, loss = total[-3:]
    return total[:-3] / max(n, 1), float(loss / n_held_out) if n_held_out else None


def step(blocks: RDD, weights: np.ndarray, slope: np.ndarray, units: int) -> np.ndarray:
    """``weights`` after a step against ``slope``, of the length that leaves the fitting rows the lowest loss."""
    size = np.linalg.norm(slope)
    if size == 0:
        return weights
    direction = -slope / size

    def of_block(block: tuple) -> np.ndarray:
        hidden, offset, out, out_offset = _layers(weights, units)
        d_hidden, d_offset, d_out, d_out_offset = _layers(direction, units)
        held_out, labels = block[:2]
        counts = _counts(block, len(hidden))
        here, change = counts @ hidden + offset, counts @ d_hidden + d_offset
        return np.array([_losses(_positive(_sigmoid(here + t * change), out + t * d_out, out_offset + t * d_out_offset),
                                 labels)[~held_out].sum() for t in (0.0, *STEP_LENGTHS)])

    losses = _sum_over(blocks, of_block, len(STEP_LENGTHS) + 1)
    return weights + (0.0, *STEP_LENGTHS)[int(np.argmin(losses))] * direction
