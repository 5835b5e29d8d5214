"""Brute-force reference geometry on Python lists, and a random shape generator for tests."""

from fractions import Fraction
from itertools import combinations, pairwise


def locate_point(point, polygons) -> str:
    """Classify a point as 'inside', 'boundary' or 'outside' by casting a ray north."""
    x, y = point
    inside = False
    for rings in polygons:
        in_ring = []
        for ring in rings:
            crossings = 0
            for (x1, y1), (x2, y2) in pairwise(ring):
                side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if side == 0 and (x - x1) * (x - x2) <= 0 and (y - y1) * (y - y2) <= 0:
                    return "boundary"
                crossings += (x1 > x) != (x2 > x) and (side < 0) == (x2 > x1)
            in_ring.append(crossings % 2)
        inside |= bool(in_ring[0]) and not any(in_ring[1:])
    return "inside" if inside else "outside"


def shapes_overlap(shape_a, shape_b) -> bool:
    """Return whether two shapes share area, testing each face their edges form in exact arithmetic."""
    shape_a, shape_b = (
        [[[tuple(map(Fraction, v)) for v in ring] for ring in rings] for rings in shape]
        for shape in (shape_a, shape_b)
    )
    segments = {
        (
            min(x1, x2),
            max(x1, x2),
            (y2 - y1) / (x2 - x1),
            y1 - x1 * (y2 - y1) / (x2 - x1),
        )
        for rings in shape_a + shape_b
        for ring in rings
        for (x1, y1), (x2, y2) in pairwise(ring)
        if x1 != x2
    }
    x_breakpoints = {x for segment in segments for x in segment[:2]}
    for a, b in combinations(segments, 2):
        low, high = max(a[0], b[0]), min(a[1], b[1])
        if (
            low < high
            and a[2] != b[2]
            and low < (x := (b[3] - a[3]) / (a[2] - b[2])) < high
        ):
            x_breakpoints.add(x)
    for x in (sum(pair) / 2 for pair in pairwise(sorted(x_breakpoints))):
        y_values = sorted(
            {
                slope * x + intercept
                for low, high, slope, intercept in segments
                if low < x < high
            }
        )
        for y in (sum(pair) / 2 for pair in pairwise(y_values)):
            if (
                locate_point((x, y), shape_a)
                == "inside"
                == locate_point((x, y), shape_b)
            ):
                return True
    return False


def random_shape(rng, west, south, step, corners=6, side=4):
    """Generate random polygons on a grid. Rings may self-intersect and cross each other."""

    def random_ring():
        vertices = [
            (west + step * rng.randint(0, side), south + step * rng.randint(0, side))
            for _ in range(rng.randint(3, corners))
        ]
        return [*vertices, vertices[0]]

    num_polygons = rng.choice([1, 1, 1, 2])
    return [
        [random_ring() for _ in range(rng.choice([1, 1, 1, 2, 3]))]
        for _ in range(num_polygons)
    ]
