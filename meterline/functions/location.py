"""The zone that a point lies in."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.overlay import inside
from meterline.session import BROADCAST_ROW_LIMIT

#: Feet within which a point counts as lying on a border; only rounding is evened out.
ON_BORDER = 1e-6
#: Columns and rows of the grid that is laid over a map, and the number of cells that are looked up at once.
CELLS, CELLS_AT_ONCE = 256, 8192
#: Marks cells that an edge touches.
UNKNOWN = np.iinfo(np.int64).min
#: Batches of points that are looked up together, since each look at the map costs as much as many points.
BATCHES = 20


def on_border(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each point lies on one of the edges."""
    way, from_start = end - start, points[:, None] - start
    length = np.maximum((way**2).sum(1), 1e-30)
    along = np.clip((from_start * way).sum(2) / length, 0, 1)
    return (np.hypot(*np.moveaxis(from_start - along[..., None] * way, 2, 0)) <= ON_BORDER).any(1)


class ZoneMap:
    """Zone shapes as arrays of edges, in the order of their ids, under a grid.

    All points of a cell that no edge touches lie in the same zone, which is looked up once for the cell. Only points in the
    other cells are compared with edges.
    """

    def __init__(self, records: DataFrame):
        shaped = records.filter(F.col("LocationID").isNotNull() & (F.size("coordinates") > 0))
        # The map is sent to every task, so its size is checked.
        rows = shaped.select(F.col("LocationID").alias("id"), "coordinates").distinct().limit(BROADCAST_ROW_LIMIT + 1).collect()
        if len(rows) > BROADCAST_ROW_LIMIT:
            raise ValueError(f"more than {BROADCAST_ROW_LIMIT} shapes are no map of zones")
        self.shapes = []
        for row in sorted(rows, key=lambda r: r.id):
            rings = [np.array(ring, float) for polygon in row.coordinates for ring in polygon]
            start, end = np.concatenate(rings), np.concatenate([np.roll(ring, -1, axis=0) for ring in rings])
            real = (start != end).any(1)
            self.shapes.append((row.id, start[real], end[real], start.min(0) - ON_BORDER, start.max(0) + ON_BORDER))
        self.low = np.min([shape[3] for shape in self.shapes], axis=0) if self.shapes else np.zeros(2)
        self.high = np.max([shape[4] for shape in self.shapes], axis=0) if self.shapes else np.zeros(2)
        self.cell = np.maximum((self.high - self.low) / CELLS, ON_BORDER)
        touched = np.zeros((CELLS, CELLS), bool)
        for _, start, end, _, _ in self.shapes:
            first, last = self.cells(np.minimum(start, end) - ON_BORDER), self.cells(np.maximum(start, end) + ON_BORDER)
            for (left, bottom), (right, top) in zip(first.tolist(), last.tolist()):
                touched[left : right + 1, bottom : top + 1] = True
        self.grid = np.full((CELLS, CELLS), UNKNOWN, np.int64)
        free = np.argwhere(~touched)
        for some in np.array_split(free, -(-len(free) // CELLS_AT_ONCE) or 1):
            self.grid[tuple(some.T)] = self.compared(self.low + (some + 0.5) * self.cell)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Column and row of the cell of each point; points beyond the grid count to its outermost cells."""
        return np.clip((points - self.low) / self.cell, 0, CELLS - 1).astype(np.int64)

    def zones(self, points: np.ndarray) -> np.ndarray:
        """The least id of the zones that cover each point, borders included; 0 for none."""
        found = np.zeros(len(points), np.int64)
        near = np.flatnonzero(((points >= self.low) & (points <= self.high)).all(1))
        found[near] = self.grid[tuple(self.cells(points[near]).T)]
        unknown = np.flatnonzero(found == UNKNOWN)
        found[unknown] = self.compared(points[unknown])
        return found

    def compared(self, points: np.ndarray) -> np.ndarray:
        """What `zones` tells, from the edges alone."""
        found = np.zeros(len(points), np.int64)
        order = np.argsort(points[:, 0], kind="stable")
        x = points[order, 0]
        for number, start, end, low, high in self.shapes:
            near = order[np.searchsorted(x, low[0]) : np.searchsorted(x, high[0], "right")]
            near = near[(found[near] == 0) & (points[near, 1] >= low[1]) & (points[near, 1] <= high[1])]
            if len(near):
                covered = inside(points[near], start, end)
                covered[~covered] = on_border(points[near[~covered]], start, end)
                found[near[covered]] = number
        return found


def zone_at(zones: ZoneMap, x: Column, y: Column) -> Column:
    """The zone id of a point, in the coordinates of the map; null without a point or outside every zone."""

    def located(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        while some := list(islice(batches, BATCHES)):
            points = np.concatenate([np.stack([xs.to_numpy(float), ys.to_numpy(float)], axis=1) for xs, ys in some])
            known, ids = np.isfinite(points).all(1), np.zeros(len(points), np.int64)
            ids[known] = zones.zones(points[known])
            for own in np.split(ids, np.cumsum([len(xs) for xs, _ in some])[:-1]):
                yield pd.Series(own, dtype="Int32").mask(own == 0)

    return F.pandas_udf(located, "int")(x, y)
