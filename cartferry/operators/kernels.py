"""NumPy and pandas kernels that run on executors, on bounded chunks that Spark has partitioned and shuffled."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LINKS_AT_ONCE = 1_000_000

# Identity element of each aggregate, i.e. its result on empty input.
AGGREGATE_IDENTITIES = {"sum": 0, "max": -(1 << 63)}


@dataclass(frozen=True)
class StripSolver:
    """Implements the two stages of :func:`cartferry.operators.dominance.aggregate_dominated`."""

    how: str
    y_cuts: np.ndarray

    def within_vertical(self, strip: pd.DataFrame) -> pd.DataFrame:
        """Compute partial results within the strip, and append a summary of its points below each horizontal strip."""
        strip = strip.sort_values("y")
        strip["horizontal"] = np.searchsorted(self.y_cuts, strip["y"], side="right")
        x_rank = np.unique(strip.pop("x").to_numpy(), return_inverse=True)[1]
        return pd.concat([self._answer(strip, x_rank), self._stand_ins(strip)])

    def within_horizontal(self, strip: pd.DataFrame) -> pd.DataFrame:
        """Merge the points and summary points from vertical strips further left into each probe's result."""
        strip = strip.sort_values("y")
        aggregated = self._answer(strip, strip["vertical"].to_numpy())
        return aggregated.loc[aggregated["is_probe"], ["id", "tag", "value"]]

    @property
    def _combine(self) -> np.ufunc:
        return np.add if self.how == "sum" else np.maximum

    def _stand_ins(self, strip: pd.DataFrame) -> pd.DataFrame:
        points = strip[~strip["is_probe"]]
        strip_aggs = np.full(
            len(self.y_cuts) + 1, AGGREGATE_IDENTITIES[self.how], dtype=np.int64
        )
        self._combine.at(
            strip_aggs, points["horizontal"].to_numpy(), points["value"].to_numpy()
        )
        prefix_aggs = self._combine.accumulate(strip_aggs)[:-1]
        summaries = pd.DataFrame(
            {"horizontal": np.arange(1, len(strip_aggs)), "value": prefix_aggs}
        )
        summary_points = summaries.assign(
            id=0, tag=0, is_probe=False, y=-np.inf, vertical=strip["vertical"].iloc[0]
        )
        return summary_points[prefix_aggs != AGGREGATE_IDENTITIES[self.how]]

    def _answer(self, strip: pd.DataFrame, rank: np.ndarray) -> pd.DataFrame:
        """Aggregate into each probe the preceding points that have a strictly lower rank.

        Two distinct ranks have exactly one highest differing bit, so one running aggregate per bit includes
        each such point exactly once.
        """
        identity = AGGREGATE_IDENTITIES[self.how]
        is_probe = strip["is_probe"].to_numpy()
        result = strip["value"].to_numpy()
        point_values = np.where(is_probe, identity, result)
        for bit in range(int(rank.max()).bit_length()):
            is_upper_half = (rank >> bit) & 1 == 1
            lower_half = pd.Series(
                np.where(is_upper_half, identity, point_values)
            ).groupby(rank >> (bit + 1), sort=False)
            running_agg = (
                lower_half.cumsum() if self.how == "sum" else lower_half.cummax()
            )
            result = np.where(
                is_upper_half, self._combine(result, running_agg.to_numpy()), result
            )
        return strip.assign(value=np.where(is_probe, result, point_values))


def shorten_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rewrite each chunk of up to about a million ``high``-``low`` edges as star graphs, preserving connectivity."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= MAX_LINKS_AT_ONCE:
            yield _to_star_edges(pd.concat(buffer))
            buffer, row_count = [], 0
    if buffer:
        yield _to_star_edges(pd.concat(buffer))


def _to_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    ids, positions = np.unique(
        np.concatenate([edges["high"], edges["low"]]), return_inverse=True
    )
    high, low = np.split(positions, 2)
    label = np.arange(len(ids))
    while (label[high] != label[low]).any():
        np.minimum.at(
            label,
            np.maximum(label[high], label[low]),
            np.minimum(label[high], label[low]),
        )
        while (label[label] != label).any():
            label = label[label]
    return pd.DataFrame({"high": ids, "low": ids[label]})[ids != ids[label]]
