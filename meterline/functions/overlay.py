"""Polygons laid over one another: their union, what several cover together, and the border that two share.

All edges are split where they meet, so that no two cross or partly run along each other. Each piece then has one answer,
for every shape, to whether it covers the ground left and right of it. A union's border are the pieces with covered ground
on one side only; an area follows from the pieces around it. Shapes are those of one zone or of two neighbours.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Points this close, in feet, count as one when shapes are united: small slips of drawing make no gaps or slivers.
TOUCH = 0.01
#: The same where areas are compared: only rounding is evened out.
EXACT = 1e-6

SHAPE = "array<array<array<array<double>>>>"
BLOCK = 256


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def ring_area(ring: np.ndarray) -> float:
    """Positive when the ring runs counter-clockwise."""
    near = ring - ring[0]
    return float(cross(near, np.roll(near, -1, axis=0)).sum()) / 2


def inside(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether a ray from each point crosses the edges an odd number of times."""
    found = np.zeros(len(points), bool)
    for first in range(0, len(start), BLOCK):
        a, b = start[first : first + BLOCK], end[first : first + BLOCK]
        y = points[:, 1:]
        spans = (a[:, 1] > y) != (b[:, 1] > y)
        with np.errstate(divide="ignore", invalid="ignore"):
            at = a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1])
        found ^= (spans & (points[:, :1] < at)).sum(1) % 2 == 1
    return found


def merged(points: np.ndarray, touch: float) -> np.ndarray:
    """For each of different points, sorted by x and y, the number of the first one that counts as the same."""
    same, step = np.arange(len(points)), 1
    while step < len(points):
        near = points[step:] - points[:-step]
        if not (near[:, 0] <= touch).any():
            break
        close = np.flatnonzero(np.hypot(*near.T) <= touch)
        np.minimum.at(same, close + step, same[close])
        step += 1
    while (same[same] != same).any():
        same = same[same]
    return same


class Overlay:
    """The split edges of some shapes. `left` and `right` tell, for each piece and shape, where it covers the ground.

    With `low` and `high`, only edges that reach the box between these points are looked at.
    """

    def __init__(self, shapes: list, touch: float, low: np.ndarray | None = None, high: np.ndarray | None = None):
        rings, owners = [], []
        for number, shape in enumerate(shapes):
            for polygon in shape:
                for k, ring in enumerate(polygon):
                    ring = np.array(ring, dtype=float)
                    area = ring_area(ring)
                    if area:  # every ring gets the ground on its left
                        rings.append(ring if (area > 0) == (k == 0) else ring[::-1])
                        owners.append(number)
        self.origin = rings[0][0] if rings else np.zeros(2)
        rings = [ring - self.origin for ring in rings]
        start = np.concatenate([np.zeros((0, 2)), *rings])
        end = np.concatenate([np.zeros((0, 2)), *(np.roll(ring, -1, axis=0) for ring in rings)])
        owner = np.repeat(np.array(owners, int), [len(ring) for ring in rings])
        real = (start != end).any(1)
        if low is not None:
            real &= (np.maximum(start, end) >= low - self.origin - touch).all(1) & (np.minimum(start, end) <= high - self.origin + touch).all(1)
        start, end, owner = start[real], end[real], owner[real]

        edge, along, at = self.splits(start, end, touch)
        m = len(start)
        edge = np.concatenate([np.arange(m), np.arange(m), edge])
        along = np.concatenate([np.zeros(m), np.ones(m), along])
        different, number = np.unique(np.concatenate([start, end, at]), axis=0, return_inverse=True)
        self.points, number = different, merged(different, touch)[number.ravel()]
        order = np.lexsort((along, edge))
        edge, number = edge[order], number[order]
        piece = (edge[1:] == edge[:-1]) & (number[1:] != number[:-1])
        a, b, owner = number[:-1][piece], number[1:][piece], owner[edge[1:][piece]]

        pairs, which = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0, return_inverse=True)
        which = which.ravel()
        self.start, self.end = pairs.T
        self.left, self.right = (np.zeros((len(pairs), len(shapes)), bool) for _ in range(2))
        self.left[which[a < b], owner[a < b]] = True
        self.right[which[a > b], owner[a > b]] = True
        middle = (self.points[self.start] + self.points[self.end]) / 2
        for number in range(len(shapes)):  # away from a shape's own border, both sides are alike
            own = np.concatenate([np.zeros((0, 2)), *(r for r, o in zip(rings, owners) if o == number)])
            ends = np.concatenate([np.zeros((0, 2)), *(np.roll(r, -1, axis=0) for r, o in zip(rings, owners) if o == number)])
            apart = np.flatnonzero(~(self.left[:, number] | self.right[:, number]))
            covered = apart[inside(middle[apart], own, ends)]
            self.left[covered, number] = self.right[covered, number] = True

    @staticmethod
    def splits(start: np.ndarray, end: np.ndarray, touch: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where edges have to be split: the edge, how far along it, and the point."""
        way = end - start
        length = np.hypot(*way.T)
        low, high = np.minimum(start, end) - touch, np.maximum(start, end) + touch
        edges, along, points = [np.zeros(0, int)], [np.zeros(0)], [np.zeros((0, 2))]
        for first in range(0, len(start), BLOCK):
            block = slice(first, first + BLOCK)
            meets = [(low[block, None, k] <= high[:, k]) & (high[block, None, k] >= low[:, k]) for k in (0, 1)]
            i, j = np.nonzero(meets[0] & meets[1])
            i += first
            i, j = i[i != j], j[i != j]
            # How far the other edge's ends lie beside this one, and this one's beside the other.
            beside_start, beside_end = (cross(way[i], p[j] - start[i]) / length[i] for p in (start, end))
            other_start, other_end = (cross(way[j], p[i] - start[j]) / length[j] for p in (start, end))
            share = ((start[j] - start[i]) * way[i]).sum(1) / length[i] ** 2
            on = (np.abs(beside_start) <= touch) & (share * length[i] > touch) & ((1 - share) * length[i] > touch)
            edges.append(i[on])
            along.append(share[on])
            points.append(start[j[on]])
            clear = np.minimum.reduce(np.abs([beside_start, beside_end, other_start, other_end])) > touch
            crossing = clear & (beside_start * beside_end < 0) & (other_start * other_end < 0)
            share = other_start[crossing] / (other_start[crossing] - other_end[crossing])
            edges.append(i[crossing])
            along.append(share)
            points.append(start[i[crossing]] + share[:, None] * way[i[crossing]])
        return np.concatenate(edges), np.concatenate(along), np.concatenate(points)

    def area(self, left: np.ndarray, right: np.ndarray) -> float:
        """The area of what lies left and right of the pieces as told."""
        side = left.astype(int) - right
        return float((side * cross(self.points[self.start], self.points[self.end])).sum()) / 2

    def outline(self) -> list:
        """The union as a MultiPolygon: pieces that meet only in points are polygons of their own."""
        left, right = self.left.any(1), self.right.any(1)
        ahead, back = left & ~right, right & ~left
        following = defaultdict(list)
        for a, b in sorted([*zip(self.start[ahead], self.end[ahead]), *zip(self.end[back], self.start[back])]):
            following[a].append(b)
        outer, holes = [], []
        for first in sorted(following):
            path = [first]
            while following[path[-1]]:
                here, choices = path[-1], following[path[-1]]
                came = self.points[here] - self.points[path[-2]] if len(path) > 1 else np.array([1.0, 0.0])

                def turn(b):
                    way = self.points[b] - self.points[here]
                    return math.atan2(cross(came, way), came @ way)

                then = max(choices, key=turn)  # the sharpest turn to the left stays on the same piece of ground
                choices.remove(then)
                if then in path:  # a ring is closed, maybe one that only touches the rest
                    place = path.index(then)
                    ring = self.points[path[place:]]
                    if area := ring_area(ring):
                        (outer if area > 0 else holes).append(ring)
                    path = path[: place + 1]
                else:
                    path.append(then)
        outer.sort(key=ring_area)
        parts = [[ring] for ring in outer]
        for hole in holes:
            middle = (hole[:1] + hole[1:2]) / 2
            around = [part for part in parts if inside(middle, part[0], np.roll(part[0], -1, axis=0))[0]]
            if around:
                around[0].append(hole)
        return [[(np.concatenate([ring, ring[:1]]) + self.origin).tolist() for ring in part] for part in parts]


def united(shapes: Column) -> Column:
    """The point-set union of an array of shapes as one MultiPolygon without seams; null without any."""
    return F.udf(lambda shapes: Overlay(shapes, TOUCH).outline() if shapes else None, SHAPE)(shapes)


def greatest_overlap(shapes: Column, least_difference: float) -> Column:
    """The greatest area that two of the shapes cover together, 0 without any. Pairs are left out where neither shape covers
    `least_difference` or more that the other doesn't: they are drawings of the same ground."""

    def greatest(shapes):
        found, most = Overlay(shapes or [], EXACT), 0.0
        for j in range(found.left.shape[1]):
            for i in range(j):
                a, b, c, d = found.left[:, i], found.left[:, j], found.right[:, i], found.right[:, j]
                if max(found.area(a & ~b, c & ~d), found.area(b & ~a, d & ~c)) >= least_difference:
                    most = max(most, found.area(a & b, c & d))
        return most

    return F.udf(greatest, "double")(shapes)


def shared_border(one: Column, other: Column) -> Column:
    """The length along which the unions of two arrays of shapes have a common border."""

    def length(one, other):
        points = [np.concatenate([np.array(ring, float) for shape in own for polygon in shape for ring in polygon]) for own in (one, other)]
        low, high = np.maximum(*(p.min(0) for p in points)), np.minimum(*(p.max(0) for p in points))
        found, n = Overlay([*one, *other], TOUCH, low, high), len(one)
        common = np.ones(len(found.start), bool)
        for own in (slice(None, n), slice(n, None)):
            common &= found.left[:, own].any(1) != found.right[:, own].any(1)
        return float(np.hypot(*(found.points[found.end] - found.points[found.start])[common].T).sum())

    return F.udf(length, "double")(one, other)
