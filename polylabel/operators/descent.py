"""Sub-gradient descent that passes on only what changes from step to step.

A model's hinge sum adds up the examples inside the margin.  Few examples enter
or leave it once the first steps are done, so each step sends the features of
those alone.  Every worker adds the changes to the sums it knows and derives the
weights from them; a fresh worker does the same from the first step on.  Examples
stay where they are, one row each, and no weights are collected.

The longest examples may cross the margin again and again.  Every worker is given
their features once, and a step then only names the example.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

# Feature values multiplied at once and weights updated at once, so that they stay in the processor's cache.
CHUNK = 1 << 10
WEIGHT_BYTES = 24  # a weight, the one before it and its hinge sum


class Models(NamedTuple):
    """What all workers know of the models trained together."""

    run: str
    label_ids: list[int]
    reg: float
    examples: list[tuple[int, int]]  # of each view: its number of weights and of training examples
    longest: Any = None  # a broadcast of the ids, places and values of the longest examples


class State:
    """Hinge sums and weights after the steps whose changes were added."""

    def __init__(self, models: Models):
        self.models, self.steps = models, 0
        self.n = np.repeat(*np.array([(n, size) for size, n in models.examples], dtype=np.int64).T)[:, None]
        self.sums = np.zeros((len(self.n), len(models.label_ids)))
        # The weights of this step and of the one before, side by side.
        self.weights = np.zeros((len(self.n), 2 * len(models.label_ids)))

    def add(self, place: np.ndarray, label: np.ndarray, value: np.ndarray) -> None:
        width = len(self.models.label_ids)
        for which in np.flatnonzero(place < 0):  # one of the longest examples
            places, values = (column[-1 - place[which]] for column in self.models.longest.value[1:])
            found = self.sums if label[which] == width else self.sums[:, label[which], None]
            np.add.at(found, places, (value[which] * values)[:, None])
        place, label, value = (column[place >= 0] for column in (place, label, value))
        every = label == width
        self.sums[place[every]] += value[every, None]
        self.sums[place[~every], label[~every]] += value[~every]
        self.steps += 1
        eta = 1.0 / np.sqrt(self.steps)
        for first in range(0, len(self.n), CHUNK):
            rows = slice(first, first + CHUNK)
            weights = self.weights[rows]
            weights[:, width:] = weights[:, :width]
            weights[:, :width] *= 1.0 - eta * self.models.reg
            weights[:, :width] += eta / self.n[rows] * self.sums[rows]


_latest: list[State] = []  # of this worker; a cache, since the changes give the same state again


def state_after(models: Models, changes: list) -> State:
    """The state after the steps of ``changes`` (broadcasts of the arguments of ``State.add``)."""
    if not _latest or _latest[0].models.run != models.run or _latest[0].steps > len(changes):
        _latest[:] = []
        _latest.append(State(models))
    state = _latest[0]
    for change in changes[state.steps:]:
        state.add(*change.value)
    return state


def weight_places(known: dict[str, tuple[int, np.ndarray]]):
    """For ``mapInArrow`` over examples ``view, labels, copies, buckets, values``: the places of their weights instead of the buckets.

    ``known`` has each view's first place and its buckets in ascending order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["buckets"]
            buckets, owner = features.flatten().to_numpy(), features.value_parent_indices().to_numpy()
            views = batch["view"].dictionary_encode()
            of, places = views.indices.to_numpy()[owner], np.empty(len(buckets), np.int32)
            for i, view in enumerate(views.dictionary.to_pylist()):
                first, ordered = known[view]
                places[of == i] = first + np.searchsorted(ordered, buckets[of == i])
            lengths = features.value_lengths().to_numpy()
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["labels"], batch["copies"], pa.ListArray.from_arrays(offsets, pa.array(places)), batch["values"]],
                ["labels", "copies", "places", "values"])

    return run


def _margins(places: np.ndarray, values: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Every example's products with the weights; ``starts`` has one entry more than there are examples."""
    out = np.empty((len(starts) - 1, weights.shape[1]))
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + CHUNK, "right")) - 1)
        a, b = starts[first], starts[last]
        products = weights.take(places[a:b], axis=0)
        products *= values[a:b, None]
        # Adds every column in the same order, so that a later step finds the same margins for these weights.
        np.add.reduceat(products, starts[first:last] - a, axis=0, out=out[first:last])
        first = last
    return out


def _targets(labels: pa.ListArray, label_ids: list[int]) -> np.ndarray:
    owner, found = labels.value_parent_indices().to_numpy(), labels.flatten().to_numpy(zero_copy_only=False)
    y = np.full((len(labels), len(label_ids)), -1, dtype=np.int8)
    for i, label in enumerate(label_ids):
        y[owner[found == label], i] = 1
    return y


def hinge_changes(models: Models, changes: list):
    """For ``mapInArrow`` over examples ``labels, places, values``: the changes of the next step's hinge sums.
    With ``copies``, an example's margin counts so many times.

    ``cell`` is a weight's place times (labels + 1) plus the label's position; the
    last position stands for a change that all labels share.  A negative place
    (-1 for the first) names one of the longest examples, and ``value`` is then how
    often its features are added.
    """
    width = len(models.label_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = state_after(models, changes)
        for batch in batches:
            if not batch.num_rows:
                continue
            features = batch["places"]
            places, values = features.flatten().to_numpy(), batch["values"].flatten().to_numpy()
            starts = features.offsets.to_numpy().astype(np.int64)
            starts -= starts[0]
            y = _targets(batch["labels"], models.label_ids)
            if state.steps:
                margins = np.tile(y, 2) * _margins(places, values, starts, state.weights)
                if "copies" in batch.schema.names:
                    margins *= batch["copies"].to_numpy()[:, None]
                inside = margins < 1.0
                moved = y * (inside[:, :width].astype(np.int8) - inside[:, width:])
            else:
                moved = y
            kinds = np.arange(-2, 3)
            shared = kinds[np.argmax([(moved == kind).sum(axis=1) for kind in kinds], axis=0)]
            moved = np.column_stack([moved - shared[:, None], shared])
            row, label = np.nonzero(moved)
            if models.longest:
                ids, named = batch["id"].to_numpy(), np.zeros(batch.num_rows, dtype=np.int64)
                for i, one in enumerate(models.longest.value[0]):
                    named[ids == one] = -1 - i
                known = named[row] < 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(named[row[known]] * (width + 1) + label[known]),
                    pa.array(moved[row[known], label[known]].astype(np.float64))], names=["cell", "value"])
                row, label = row[~known], label[~known]
            length = (starts[1:] - starts[:-1])[row]
            at = np.repeat(starts[row] - np.cumsum(length) + length, length) + np.arange(length.sum())
            cells, owner = np.unique(places[at].astype(np.int64) * (width + 1) + np.repeat(label, length), return_inverse=True)
            sums = np.bincount(owner, values[at] * np.repeat(moved[row, label], length), minlength=len(cells))
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums, pa.float64())], names=["cell", "value"])

    return run


def current_weights(models: Models, changes: list):
    """For ``mapInArrow`` over ``view, bucket, _size, place``: the weights instead of the place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = state_after(models, changes).weights
        for batch in batches:
            found = weights[batch["place"].to_numpy()]
            columns = {name: batch[name] for name in ("view", "bucket", "_size")}
            columns |= {f"w_{i}": pa.array(found[:, i]) for i in range(len(models.label_ids))}
            yield pa.RecordBatch.from_pydict(columns)

    return run
