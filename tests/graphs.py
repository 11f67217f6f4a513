"""Small test graphs and brute-force reference implementations of the Spark graph traversals."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from random import Random

Edge = tuple[str, str]


def make_random_graph(seed: int, nodes: int, edges: int) -> list[Edge]:
    """Return distinct random edges without self-loops; about a third point to one hub node."""
    rng = Random(seed)
    node_names = [f"n{i}" for i in range(nodes)]
    pairs = (rng.sample(node_names, 2) for _ in range(edges))
    return sorted(
        {(src, dst if i % 3 else "hub") for i, (src, dst) in enumerate(pairs)}
    )


def make_chain(prefix: str, length: int) -> list[Edge]:
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)]


def iter_walks(
    edges: list[Edge], start: str, max_depth: int
) -> Iterator[tuple[str, ...]]:
    """Yield every walk of 1 to ``max_depth`` edges. Duplicate edges produce duplicate walks."""
    paths = [(start,)]
    for _ in range(max_depth):
        paths = [
            (*path, dst)
            for path in paths
            for src, dst in edges
            if src and src == path[-1]
        ]
        yield from paths


def compute_all_pairs_distances(edges: Iterable[Edge]) -> dict[str, dict[str, int]]:
    """Return the BFS distance from each node to every reachable node, including itself at 0."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency.setdefault(dst, set())
    result = {}
    for start in adjacency:
        distances, queue = {start: 0}, [start]
        for src in queue:
            for dst in adjacency[src] - distances.keys():
                distances[dst] = distances[src] + 1
                queue.append(dst)
        result[start] = distances
    return result
