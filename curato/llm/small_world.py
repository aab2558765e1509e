"""Hierarchical navigable small-world graphs over unit vectors, built and searched many nodes at a time.

Layer 0 links all nodes, each higher layer the first sixteenth of those below it. A search starts from the nodes
of the top layer and walks each layer from the best nodes of the one above, keeping a beam of the nearest nodes
seen. All queries take their steps together, as numpy operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEGREE, BUILD_BEAM, UPPER_BEAM, TOP = 16, 96, 8, 64
# Graphs are walked in single precision; cosines may be off by this much there.
SLACK = 1e-5
# Nearest nodes of a query that an audit looks for.
AUDITED = 10


class Graph(NamedTuple):
    """``layers[l][i]`` are the neighbours of node ``i``, -1 where there is none; ``vectors`` are in single precision."""

    vectors: np.ndarray
    exact: np.ndarray
    layers: list[np.ndarray]
    top: int


def _cosines(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.where(nodes < 0, -np.inf, np.einsum("nkd,nd->nk", vectors[nodes], queries))


def _walk(vectors, links, queries, nodes, beam):
    """The nearest nodes reached from ``nodes`` (one row per query; -1: none), nearest first, and their cosines."""
    nodes = np.concatenate([nodes, np.full((len(queries), beam), -1)], 1)
    near = _cosines(vectors, nodes, queries)
    order = np.argsort(-near, 1, kind="stable")[:, :beam]
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    seen, live = np.isinf(near), np.arange(len(queries))
    while len(live):
        at = np.argmin(seen[live], 1)
        going = ~seen[live, at]
        live, at = live[going], at[going]
        seen[live, at] = True
        more = links[nodes[live, at]]
        more = np.where((more[:, :, None] == nodes[live][:, None, :]).any(2), -1, more)
        joined = [np.concatenate(x, 1) for x in ((nodes[live], more), (near[live], _cosines(vectors, more, queries[live])),
                                                 (seen[live], more < 0))]
        order = np.argsort(-joined[1], 1, kind="stable")[:, :beam]
        nodes[live], near[live], seen[live] = (np.take_along_axis(x, order, 1) for x in joined)
    return nodes, near


def _choose(vectors, owners, nodes, degree):
    """Up to ``degree`` of each owner's candidate nodes: the nearest, without those nearer to a chosen one."""
    near = _cosines(vectors, np.where(nodes == owners[:, None], -1, nodes), vectors[owners])
    order = np.argsort(-near, 1, kind="stable")
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    among = vectors[nodes] @ vectors[nodes].transpose(0, 2, 1)
    chosen = np.zeros(nodes.shape, bool)
    for k in range(nodes.shape[1]):
        hidden = (chosen & (among[:, k] >= near[:, k, None])).any(1)
        chosen[:, k] = ~np.isinf(near[:, k]) & ~hidden & (chosen.sum(1) < degree)
    first = np.argsort(~chosen, 1, kind="stable")[:, :degree]
    out = np.where(np.take_along_axis(chosen, first, 1), np.take_along_axis(nodes, first, 1), -1)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1)


def _link(vectors, links, new, candidates, degree):
    """Link new nodes to their chosen candidates, and these back to them."""
    links[new] = _choose(vectors, new, candidates, degree)
    back, to = links[new].ravel(), np.repeat(new, degree)
    back, to = back[back >= 0], to[back >= 0]
    order = np.lexsort((-np.einsum("nd,nd->n", vectors[back], vectors[to]), back))
    back, to = back[order], to[order]
    owners, first, counts = np.unique(back, return_index=True, return_counts=True)
    rank = np.arange(len(back)) - np.repeat(first, counts)
    offered = np.full((len(owners), degree), -1)
    fits = rank < degree
    offered[np.repeat(np.arange(len(owners)), counts)[fits], rank[fits]] = to[fits]
    offered = np.where((offered[:, :, None] == links[owners][:, None, :]).any(2), -1, offered)
    links[owners] = _choose(vectors, owners, np.concatenate([links[owners], offered], 1), degree)


def _nearest_of(vectors, new, pool, count):
    """For each new node, the nearest nodes of a small pool."""
    near = vectors[new] @ vectors[pool].T
    near[new[:, None] == pool] = -np.inf
    count = min(count, len(pool))
    return pool[np.argpartition(-near, count - 1, 1)[:, :count]]


def _enter(graph: Graph, queries: np.ndarray, above: int) -> np.ndarray:
    """Nodes to start from in the layer below layer ``above``."""
    nodes = np.tile(np.arange(graph.top), (len(queries), 1))
    for links in reversed(graph.layers[above:]):
        nodes, _ = _walk(graph.vectors, links, queries, nodes, UPPER_BEAM)
    return nodes


def build(vectors: np.ndarray) -> Graph:
    """The graph over unit vectors, which should come in no special order."""
    exact, vectors = vectors, vectors.astype(np.float32)
    sizes = [len(vectors)]
    while sizes[-1] > TOP:
        sizes.append(sizes[-1] // 16)
    layers: list[np.ndarray] = [np.zeros((0, 0), int)] * (len(sizes) - 1)
    for level in reversed(range(len(layers))):
        degree = DEGREE * (1 if level else 2)
        links = layers[level] = np.full((sizes[level], degree), -1)
        graph = Graph(vectors, exact, layers, sizes[-1])
        done = min(sizes[level], max(TOP, sizes[level + 1]))
        first = np.arange(done)
        _link(vectors, links, first, _nearest_of(vectors, first, first, BUILD_BEAM), degree)
        while done < sizes[level]:
            new = np.arange(done, min(sizes[level], 2 * done, done + 1024))
            reached, _ = _walk(vectors, links, vectors[new], _enter(graph, vectors[new], level + 1), BUILD_BEAM)
            _link(vectors, links, new, np.concatenate([reached, _nearest_of(vectors, new, new, 8)], 1), degree)
            done += len(new)
    return Graph(vectors, exact, layers, sizes[-1])


def within(graph: Graph, queries: np.ndarray, least: float, own: bool = False, recall: float = 0.995,
           beam: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of at least ``least``; ``own``: the queries are the graph's own nodes.

    Each beam width is audited first: 64 queries are compared with every node, and if their beams miss more than a share
    of 1 - ``recall`` of their nearest nodes, linked or not, or of their pairs, the next width is tried. A beam full of
    hits may hide more, so such queries go on with wider beams too. Once beams would cover much of the graph, the rest is
    compared with every node.
    """
    vectors, todo = graph.exact, np.arange(len(queries))
    rough, likely = queries.astype(np.float32), least - SLACK
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def walk(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = np.concatenate([part[:, None], graph.layers[0][part]], 1) if own else _enter(graph, rough[part], 1)
        return _walk(graph.vectors, graph.layers[0], rough[part], start, beam)

    while len(todo) and graph.layers and beam <= min(128, len(vectors) // 8):
        audit = todo[np.linspace(0, len(todo) - 1, min(64, len(todo))).astype(int)]
        near, true = walk(audit)[1], queries[audit] @ vectors.T
        edge = np.partition(true, -AUDITED, 1)[:, -AUDITED, None] - SLACK
        reached = np.minimum((near >= edge).sum(1), AUDITED).sum()
        open_ended = (near >= likely).all(1)
        pairs = (true[~open_ended] >= likely).sum()
        if reached >= recall * AUDITED * len(audit) and (near[~open_ended] >= likely).sum() >= recall * pairs:
            nodes, near = (np.concatenate(x) for x in zip(*map(walk, np.array_split(todo, -(-len(todo) // 1024)))))
            hits = near >= likely
            complete = np.flatnonzero(~hits.all(1))
            at, column = np.nonzero(hits[complete])
            query, node = todo[complete][at], nodes[complete][at, column]
            linked = np.einsum("nd,nd->n", queries[query], vectors[node]) >= least
            found.append((query[linked], node[linked]))
            todo = np.delete(todo, complete)
        beam *= 2
    for part in np.array_split(todo, -(-len(todo) // 512)) if len(todo) else []:
        at, node = np.nonzero(queries[part] @ vectors.T >= least)
        found.append((part[at], node))
    query, node = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
    other = (query != node) | (not own)
    return query[other], node[other]
