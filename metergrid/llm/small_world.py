"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Nodes are linked to near neighbours that lie in different directions.  Whenever
the graph has grown sixteenfold its links are kept as an upper layer; a search
descends through these layers and ends with a beam in the whole graph.

A vector very close to a node joins the node's ball instead of becoming a node,
so that large groups of near copies do not crowd the graph.
"""

from __future__ import annotations

import numpy as np

#: Links of a node.
LINKS = 16
#: The beam used while building.
BUILD = 32
#: Vectors searched or added together.
BATCH = 512
GROWTH = 16


def search(nodes: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` nodes nearest to each query that a beam search finds from its start, best first, and their cosines (-2 where there are fewer)."""
    every = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links)), bool)
    seen[every, starts] = True
    found, near = np.full((len(queries), width), -1), np.full((len(queries), width), -2.0, np.float32)
    found[:, 0], near[:, 0] = starts, np.einsum("ij,ij->i", nodes[starts], queries)
    fresh = found >= 0
    while True:
        best = np.where(fresh[every], near[every], -3).argmax(1)
        going = fresh[every, best]
        every, best = every[going], best[going]
        if not len(every):
            break
        fresh[every, best] = False
        onward = links[found[every, best]]
        row, column = np.nonzero((onward >= 0) & ~seen[every[:, None], onward])
        node = onward[row, column]
        seen[every[row], node] = True
        added, cosines = np.full(onward.shape, -1), np.full(onward.shape, -2.0, np.float32)
        added[row, column], cosines[row, column] = node, np.einsum("ij,ij->i", nodes[node], queries[every[row]])
        cosines = np.concatenate([near[every], cosines], 1)
        kept = np.argpartition(-cosines, width - 1, 1)[:, :width]
        near[every] = np.take_along_axis(cosines, kept, 1)
        found[every] = np.take_along_axis(np.concatenate([found[every], added], 1), kept, 1)
        fresh[every] = np.take_along_axis(np.concatenate([fresh[every], added >= 0], 1), kept, 1)
    order = np.argsort(-near, 1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)


def spread_out(nodes: np.ndarray, near: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Up to LINKS of the candidates `near` (best first, -1 for none) per row.

    A candidate comes after the others if it is closer to a better one than to the node itself.
    """
    between = np.einsum("bid,bjd->bij", nodes[near], nodes[near])
    taken = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        hidden = (taken & (between[:, i] > cosines[:, i, None])).any(1)
        taken[:, i] = (near[:, i] >= 0) & ~hidden
    rank = np.where(near < 0, 2, np.where(taken, 0, 1))
    order = np.argsort(rank, 1, kind="stable")[:, :LINKS]
    chosen = np.take_along_axis(near, order, 1)
    return np.pad(chosen, ((0, 0), (0, LINKS - chosen.shape[1])), constant_values=-1)


class SmallWorld:
    """Unit vectors in balls around the nodes of a graph.

    `ball` has every vector's node and `centres` every node's vector; all
    vectors of a ball have a cosine of at least `close` with its centre.
    """

    def __init__(self, vectors: np.ndarray, close: float) -> None:
        self.vectors, self.close = vectors, close
        self.nodes = np.zeros(vectors.shape, np.float32)
        self.links = np.full((len(vectors), LINKS), -1)
        self.centres, self.ball = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        self.size, self.layers = 0, []
        start = 0
        while start < len(vectors):
            end = min(len(vectors), start + min(BATCH, max(GROWTH, self.size)))
            self.add(np.arange(start, end))
            start = end

    def nearest(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes near each query and their cosines, best first."""
        starts = np.zeros(len(queries), np.int64)
        for layer in self.layers:
            starts = search(self.nodes, layer, queries, starts, 2)[0][:, 0]
        return search(self.nodes, self.links[: self.size], queries, starts, width)

    def add(self, new: np.ndarray) -> None:
        vectors = self.vectors[new].astype(np.float32)
        if self.size:
            near, cosines = self.nearest(vectors, min(BUILD, self.size))
        else:
            near, cosines = np.full((len(new), 1), -1), np.full((len(new), 1), -2.0, np.float32)
        among = vectors @ vectors.T
        # Vectors added together do not find each other in the graph.
        own = np.full(len(new), -1)
        twin = (np.tril(among, -1) >= self.close).any(1)
        for i in range(len(new)):
            if cosines[i, 0] >= self.close and self.within(new[i], near[i, 0]):
                self.ball[new[i]] = near[i, 0]
                continue
            if twin[i]:
                centres = np.flatnonzero((own[:i] >= 0) & (among[i, :i] >= self.close))
                best = centres[among[i, centres].argmax()] if len(centres) else -1
                if best >= 0 and self.within(new[i], own[best]):
                    self.ball[new[i]] = own[best]
                    continue
            own[i] = self.ball[new[i]] = self.size
            self.centres[self.size] = new[i]
            self.nodes[self.size] = vectors[i]
            self.size += 1
        added = np.flatnonzero(own >= 0)
        if len(added):
            self.link(own[added], near[added], cosines[added], among[np.ix_(added, added)])

    def within(self, vector: int, node: int) -> bool:
        return float(self.vectors[vector] @ self.vectors[self.centres[node]]) >= self.close

    def link(self, new: np.ndarray, near: np.ndarray, cosines: np.ndarray, among: np.ndarray) -> None:
        """Links new nodes with their neighbours in the graph and among themselves, both ways."""
        np.fill_diagonal(among, -2)
        best = np.argsort(-among, 1, kind="stable")[:, : min(LINKS, len(new) - 1)]
        near = np.concatenate([near, new[best]], 1)
        self.links[new] = self.chosen(near, np.concatenate([cosines, np.take_along_axis(among, best, 1)], 1))
        row, column = np.nonzero(self.links[new] >= 0)
        source, target = new[row], self.links[new][row, column]
        cosine = np.einsum("ij,ij->i", self.nodes[source], self.nodes[target])
        order = np.lexsort((-cosine, target))
        source, target, cosine = source[order], target[order], cosine[order]
        changed, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        few = place < LINKS
        more = np.full((len(changed), LINKS), -1)
        more[np.searchsorted(changed, target[few]), place[few]] = source[few]
        more[(more[:, :, None] == self.links[changed][:, None, :]).any(2)] = -1
        near = np.concatenate([self.links[changed], more], 1)
        cosines = np.einsum("bjd,bd->bj", self.nodes[near], self.nodes[changed])
        self.links[changed] = self.chosen(near, np.where(near >= 0, cosines, -2))
        if self.size >= 2 * GROWTH ** (len(self.layers) + 1):
            self.layers.append(self.links[: self.size].copy())

    def chosen(self, near: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        order = np.argsort(-cosines, 1, kind="stable")
        return spread_out(self.nodes, np.take_along_axis(near, order, 1), np.take_along_axis(cosines, order, 1))
