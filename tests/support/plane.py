"""Brute-force planar geometry using exact rational arithmetic."""

import math
from fractions import Fraction
from itertools import pairwise


def edges(rings):
    return [
        edge
        for ring in rings or []
        for edge in pairwise([(Fraction(x), Fraction(y)) for x, y in ring])
    ]


def cross_product(origin, a, b):
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def contains(rings, lon, lat):
    """Return whether the point is strictly inside the polygon, using northward ray casting."""
    if lon is None or lat is None or not math.isfinite(lon + lat):
        return False
    point = (Fraction(lon), Fraction(lat))
    inside = False
    candidate_edges = [
        (a, b)
        for ring in rings or []
        for a, b in pairwise(ring)
        if min(a[0], b[0]) <= lon <= max(a[0], b[0])
    ]
    for west, east in map(sorted, edges(candidate_edges)):
        if cross_product(west, east, point) == 0 and west <= point <= east:
            return False
        inside ^= point[0] < east[0] and cross_product(west, east, point) < 0
    return inside


def area(rings):
    """Return the signed area: positive for clockwise exterior rings, negative for anticlockwise holes."""
    return -sum(cross_product((0, 0), a, b) for a, b in edges(rings)) / 2


def centroid(rings):
    return [
        float(
            sum((a[i] + b[i]) * cross_product((0, 0), a, b) for a, b in edges(rings))
            / area(rings)
            / -6
        )
        for i in (0, 1)
    ]


def common_area(rings, other_rings):
    """Compute the intersection area by splitting both polygons into signed triangle fans and clipping each pair."""
    total = 0
    for sign, triangle in _fan_triangulate(rings):
        for other_sign, other_triangle in _fan_triangulate(other_rings):
            clipped = triangle
            for a, b in pairwise(other_triangle):
                clipped = _clip_to_half_plane(clipped, a, b)
            total -= sign * other_sign * area([clipped])
    return float(total)


def shared_length(rings, other_rings):
    edges_a, edges_b = (
        {tuple(sorted(edge)) for edge in edges(shape)} for shape in (rings, other_rings)
    )
    return float(sum(math.dist(a, b) for a, b in edges_a & edges_b))


def clip_to_voronoi_cell(ring, site, sites):
    """Clip a convex ring to the Voronoi cell of ``site``."""
    for other in sites:
        midpoint = ((site[0] + other[0]) / 2, (site[1] + other[1]) / 2)
        ring = _clip_to_half_plane(
            ring,
            midpoint,
            (midpoint[0] - (other[1] - site[1]), midpoint[1] + (other[0] - site[0])),
        )
    return ring


def star(random, x, y, radius, vertex_count):
    """Generate an irregular clockwise ring around a point. Offsets are multiples of 1/64 to keep arithmetic exact."""
    ring = []
    for i in range(vertex_count):
        distance = radius * random.uniform(0.5, 1)
        angle = -2 * math.pi * i / vertex_count
        ring.append(
            (
                x + round(64 * distance * math.cos(angle)) / 64,
                y + round(64 * distance * math.sin(angle)) / 64,
            )
        )
    return [*ring, ring[0]]


def _fan_triangulate(rings):
    origin = (Fraction(0), Fraction(0))
    oriented_edges = [
        (cross_product(origin, a, b) > 0, a, b)
        for a, b in edges(rings)
        if cross_product(origin, a, b)
    ]
    return [
        (1, [origin, a, b, origin]) if is_ccw else (-1, [origin, b, a, origin])
        for is_ccw, a, b in oriented_edges
    ]


def _clip_to_half_plane(ring, a, b):
    clipped = []
    for p, q in pairwise(ring):
        side_p, side_q = cross_product(a, b, p), cross_product(a, b, q)
        if side_p >= 0:
            clipped.append(p)
        if side_p * side_q < 0:
            clipped.append(
                tuple(p[i] + (q[i] - p[i]) * side_p / (side_p - side_q) for i in (0, 1))
            )
    return clipped + clipped[:1]
