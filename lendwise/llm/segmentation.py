"""Sampled subword segmentations of whole texts, and their decoding.

A SentencePiece vocabulary spans a lattice over every text. Documents get their
``k`` segmentations with the largest Gumbel-perturbed log-probabilities, which is
a sample without replacement. The search is best-first over sets of
segmentations: a set is everything that agrees with a known segmentation up to
some word and differs there, its bound is the perturbed maximum of the set, and
the set with the highest bound gives the next segmentation.

Pieces never cross a word boundary, so the lattice of a word is built once for
all its occurrences in a slice of a batch. All draws come from a hash of the
row's key, and so a repeated task gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.words import hash_spans, mix, text_slices
from lendwise.sources.shipping import ship_library

#: Alternatives of a word that are less likely than this count as none.
LEAST = 1e-9
#: So many pieces are passed on at a time.
_HELD = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Pieces as a trie over bytes, with a space for the word mark."""

    step: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    byte: np.ndarray
    data: np.ndarray
    starts: np.ndarray


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces.

    A BPE model stores the rank of each piece instead of a log-probability;
    there, Zipf's law turns ranks into probabilities.
    """
    import sentencepiece

    p = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = p.get_piece_size()
    scores = np.array([p.get_score(i) for i in range(size)])
    usable = [not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i)) for i in range(size)]
    ranked = bool((scores == np.round(scores)).all())
    weight = -np.log(1 - scores + 1) - np.log(np.log(size)) if ranked else scores
    byte, nodes, ends, texts = np.zeros(256, np.int32), [{}], [-1], []
    for i in range(size):
        text = p.id_to_piece(i)
        if p.is_byte(i):
            texts.append(bytes([int(text[3:5], 16)]))
            byte[texts[-1][0]] = i
            weight[i] = weight[usable].min() - 1
            continue
        texts.append(text.replace("▁", " ").encode() if usable[i] else b"")
        at = 0
        for b in texts[-1]:
            if b not in nodes[at]:
                nodes[at][b] = len(nodes)
                nodes.append({})
                ends.append(-1)
            at = nodes[at][b]
        if at:
            ends[at] = i
    step = np.zeros((len(nodes), 256), np.uint16 if len(nodes) < 1 << 16 else np.int32)
    for k, node in enumerate(nodes):
        if node:
            step[k, list(node)] = list(node.values())
    return Vocabulary(step, np.array(ends, np.int32), weight, byte, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated ranges start .. start + length."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Lattice:
    """All segmentations of some words, which lie one after the other in ``data``."""

    def __init__(self, v: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        word = np.repeat(np.arange(len(starts)), ends - starts)
        limit = ends[word]
        at, state, length = np.arange(len(data), dtype=np.int32), np.zeros(len(data), v.step.dtype), 0
        found = []
        while len(at):
            state = v.step[state, data[at + length]]
            length += 1
            known = np.flatnonzero(state)
            at, state = at[known], state[known]
            piece = v.piece[state]
            hit = np.flatnonzero(piece >= 0)
            found.append((at[hit], np.full(len(hit), length, np.int32), piece[hit]))
            inside = at + length < limit[at]
            at, state = at[inside], state[inside]
        # Characters without a piece of their own are spelt in bytes.
        lead = (data & 0xC0) != 0x80
        char = np.cumsum(lead) - 1
        width = np.bincount(char)
        own = np.zeros(len(width), bool)
        for a, n, _ in found:
            own[char[a[n == width[char[a]]]]] = True
        spelt = np.flatnonzero(~own[char])
        found.append((spelt, np.ones(len(spelt), np.int64), v.byte[data[spelt]]))
        begin, length, piece = (np.concatenate(x) for x in zip(*found))
        depth = begin + length - starts[word[begin]]
        order = np.argsort((depth.astype(np.int64) * (len(data) + 1) + begin + length) * 256 + length)
        begin, length, self.piece, depth = begin[order], length[order], piece[order], depth[order]
        # Every word has a node more than bytes.
        self.origin = (begin + word[begin]).astype(np.int32)
        target = self.origin + length
        heads = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        counts = np.diff(np.append(heads, len(target)))
        # Nodes that can be reached are numbered in the order of their edges; the start of a word has no number.
        number = np.full(len(data) + len(starts), -1, np.int32)
        number[target[heads]] = np.arange(len(heads))
        self.back = number[self.origin]
        self.end = number[ends + np.arange(len(ends))]
        total, weight = np.zeros(len(data) + len(starts)), v.weight[self.piece]
        levels = np.flatnonzero(np.append(True, depth[heads][1:] != depth[heads][:-1])).tolist() + [len(heads)]
        for a, b in zip(levels, levels[1:]):
            edges = slice(heads[a], heads[b - 1] + counts[b - 1])
            value, group = total[self.origin[edges]] + weight[edges], heads[a:b] - heads[a]
            most = np.maximum.reduceat(value, group)
            total[target[heads[a:b]]] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, counts[a:b])), group))
        self.log_share = total[self.origin] + weight - total[target]
        # Edge e of node n is drawn by numbers from n up to upper[e].
        share = np.cumsum(np.exp(self.log_share))
        self.upper = share - np.repeat(share[heads] - np.exp(self.log_share[heads]) - np.arange(len(heads)), counts)
        self.upper[heads + counts - 1] = np.arange(1, len(heads) + 1)
        self.first = np.append(heads, len(target))

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A random segmentation per word: the edges of all, last piece first; then by word their start, number and log-probability."""
        # Equal words one after the other read the same part of the lattice.
        order = np.argsort(words)
        node, keys, left, steps = self.end[words[order]], keys[order], np.arange(len(words)), []
        number, log_p = np.zeros(len(words), np.int64), np.zeros(len(words))
        while len(left):
            edge = np.searchsorted(self.upper, node + uniform(keys), "right")
            edge = np.minimum(edge, self.first[node + 1] - 1)
            steps.append((left, edge))
            number[left] += 1
            log_p[left] += self.log_share[edge]
            node = self.back[edge]
            more = np.flatnonzero(node >= 0)
            left, node, keys = left[more], node[more], keys[more] + _STEP
        starts, edges = np.cumsum(number) - number, np.zeros(number.sum(), np.int32)
        for k, (which, edge) in enumerate(steps):
            edges[starts[which] + k] = edge
        out = [np.empty_like(x) for x in (number, number, log_p)]
        for target, value in zip(out, (starts, number, log_p)):
            target[order] = value
        return edges, *out

    def without(self, word: int, paths: list[list[int]]) -> tuple[float, list]:
        """Probability of the segmentations of a word other than ``paths``, and the weights of edges that avoid them."""
        nodes, own = [(int(self.end[word]), paths, 0)], []
        for node, through, depth in nodes:
            taken: dict[int, list] = {}
            for path in through:
                taken.setdefault(path[depth], []).append(path)
            own.append({})
            for edge, some in taken.items():
                own[-1][edge] = len(nodes) if self.back[edge] >= 0 else None
                if self.back[edge] >= 0:
                    nodes.append((int(self.back[edge]), some, depth + 1))
        free, weights = [0.0] * len(nodes), [None] * len(nodes)
        for k in range(len(nodes) - 1, -1, -1):
            a, b = self.first[nodes[k][0]], self.first[nodes[k][0] + 1]
            share = np.exp(self.log_share[a:b]).tolist()
            for edge, child in own[k].items():
                share[edge - a] *= 0.0 if child is None else free[child]
            free[k], weights[k] = sum(share), (int(a), share, own[k])
        return free[0], weights

    def draw_other(self, weights: list, key: int) -> list[int]:
        """A random segmentation by the weights of ``without``."""
        at, edges = 0, []
        draws = iter(uniform(np.uint64(key) + np.arange(1, 65, dtype=np.uint64) * _STEP).tolist())
        while True:
            start, share, own = weights[at]
            edge = start + _pick(share, draws)
            edges.append(edge)
            if own.get(edge) is None:
                break
            at = own[edge]
            if len(edges) % 32 == 0:
                draws = iter(uniform(np.uint64(key) + np.arange(64 * len(edges), 64 * len(edges) + 64, dtype=np.uint64) * _STEP).tolist())
        while (node := self.back[edges[-1]]) >= 0:
            a, b = self.first[node], self.first[node + 1]
            if len(edges) % 32 == 0:
                draws = iter(uniform(np.uint64(key) + np.arange(64 * len(edges), 64 * len(edges) + 64, dtype=np.uint64) * _STEP).tolist())
            edges.append(int(a) + _pick(np.exp(self.log_share[a:b]).tolist(), draws))
        return edges


def _pick(share: list[float], draws: Iterator[float]) -> int:
    left, last = next(draws) * sum(share), 0
    for k, p in enumerate(share):
        if p > 0:
            last, left = k, left - p
            if left < 0:
                break
    return last


def uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, from 64-bit keys."""
    return ((mix(keys) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def _bound(mass: np.ndarray, most: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Perturbed maximum of sets of segmentations with these log-masses, given that it is below ``most``."""
    return -np.logaddexp(-most, np.log(-np.log(uniform(keys))) - mass)


def _rest(share: np.ndarray) -> np.ndarray:
    """Logarithm of what a probability leaves; under ``LEAST``, that is nothing."""
    with np.errstate(divide="ignore"):
        return np.where(share < 1 - LEAST, np.log1p(-np.minimum(share, 1)), -np.inf)


class Segmentation(NamedTuple):
    row: int
    rank: int
    pieces: np.ndarray
    log_prob: float
    inclusion: float


def sample_segmentations(v: Vocabulary, column: pa.Array, keys: np.ndarray, k: int) -> Iterator[Segmentation]:
    """Up to ``k`` different segmentations of each text, best perturbed score first.

    ``inclusion`` is the probability that a segmentation is among the chosen
    ones, given the score of the best one left out; it is 1 if none is left.
    """
    for texts in text_slices(column):
        rows = len(texts.offsets) - 1
        # Every text starts with a word mark.
        data = np.insert(texts.data, texts.offsets[:-1], 32)
        first = texts.offsets + np.arange(rows + 1)
        space = data == 32
        opens = space & ~np.append(True, space[:-1])
        opens[first[:-1]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))
        _, some, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        size = (ends - starts)[some]
        by_size = np.argsort(size, kind="stable")
        some, size, word = some[by_size], size[by_size], np.argsort(by_size)[word]
        lattice = Lattice(v, data[_ranges(starts[some], size)], np.cumsum(size) - size, np.cumsum(size))
        bounds = np.searchsorted(starts, first)
        row = np.repeat(np.arange(rows), np.diff(bounds))
        seed = mix(keys[texts.first : texts.first + rows])
        place = mix(seed[row] + (np.arange(len(starts)) - bounds[row]).astype(np.uint64) * _STEP)

        edges, *parts = lattice.draw(word, place)
        pools, offset, chosen = [edges], len(edges), [tuple(parts)]
        scores, since = np.full((k + 1, rows), -np.inf), bounds[:-1].copy()
        scores[0] = -np.log(-np.log(uniform(seed)))
        alive = list(range(rows))
        frontier: list[list] = [[] for _ in range(rows)]

        def path(sample: int, at: int) -> list[int]:
            start, number, _ = chosen[sample]
            pool = np.searchsorted(begins, start[at], "right") - 1
            a = start[at] - begins[pool]
            return pools[pool][a : a + number[at]].tolist()

        begins = [0]
        for rank in range(1, k + 1):
            # Sets that leave the newest segmentation at one of its fresh words.
            log_p = chosen[-1][2]
            before = np.cumsum(log_p) - log_p
            mass = before - before[bounds[:-1]][row] + _rest(np.exp(log_p))
            bound = _bound(mass, scores[rank - 1][row], place + np.uint64(1000 * rank))
            forks = []
            for r in alive:
                if since[r] < bounds[r + 1]:
                    own = bound[since[r] : bounds[r + 1]]
                    frontier[r].append([float(own.max()), own, int(since[r]), rank - 1, None])
                top = max(frontier[r], key=lambda s: s[0], default=[-np.inf])
                if top[0] > -np.inf:
                    scores[rank, r], near = top[0], int(top[1].argmax())
                    at = top[2] + near
                    forks.append((r, at, top[3], top[4] or [path(top[3], at)]))
                    top[1][near] = -np.inf
                    top[0] = float(top[1].max())
            if rank == k or not forks:
                break
            alive = [f[0] for f in forks]
            fork, origin = np.full(rows, len(starts)), np.zeros(rows, np.int64)
            fork[alive], origin[alive] = [f[1] for f in forks], [f[2] for f in forks]
            # Words before the fork are kept, those behind it are drawn anew, and the one there must differ.
            copy = [np.choose(origin[row], [c[i] for c in chosen]) for i in range(3)]
            fresh = np.flatnonzero(np.arange(len(starts)) > fork[row])
            edges, start, number, log_p = lattice.draw(word[fresh], place[fresh] + np.uint64(77 * rank))
            copy[0][fresh], copy[1][fresh], copy[2][fresh] = offset + start, number, log_p
            begins.append(offset)
            pools.append(edges)
            offset += len(edges)
            others: list[int] = []
            for r, at, parent, used in forks:
                other = lattice.draw_other(lattice.without(word[at], used)[1], int(place[at]) ^ (77 * rank))
                copy[0][at], copy[1][at], copy[2][at] = offset + len(others), len(other), lattice.log_share[other].sum()
                others += other
                # What is left of the set that was split, at the same word.
                left = lattice.without(word[at], [*used, other])[0]
                if left > LEAST:
                    prefix = chosen[parent][2][bounds[r] : at].sum() + np.log(left)
                    left = _bound(np.array([prefix]), scores[rank, r], place[at : at + 1] + np.uint64(1000 * rank + 500))
                    frontier[r].append([float(left[0]), left, at, parent, [*used, other]])
                since[r] = at + 1
            begins.append(offset)
            pools.append(np.array(others, np.int32))
            offset += len(others)
            chosen.append(tuple(copy))
        pool = lattice.piece[np.concatenate(pools)]
        for rank, (start, number, log_p) in enumerate(chosen):
            # Edges are stored from the end of each word.
            before = np.cumsum(number) - number
            pieces = pool[np.repeat(start + number - 1 + before, number) - np.arange(number.sum())]
            cuts = np.append(before, len(pieces))[bounds].tolist()
            total = np.add.reduceat(log_p, bounds[:-1])
            inclusion = -np.expm1(-np.exp(np.minimum(total - scores[k], 700)))
            for r in np.flatnonzero(scores[rank] > -np.inf).tolist():
                yield Segmentation(texts.first + r, rank + 1, pieces[cuts[r] : cuts[r + 1]], float(total[r]), float(inclusion[r]))
        # Only one lattice is held at a time.
        lattice = edges = parts = pools = pool = chosen = copy = None


def decode(v: Vocabulary, segmentations: list[np.ndarray]) -> list[bytes]:
    """The UTF-8 texts that were segmented."""
    pieces = np.concatenate([np.zeros(0, np.int32), *segmentations])
    start, length = v.starts[pieces], v.starts[pieces + 1] - v.starts[pieces]
    data = v.data[_ranges(start, length)].tobytes()
    ends = np.append(0, np.cumsum(length))[np.cumsum([0, *map(len, segmentations)])].tolist()
    # Every text starts with a word mark.
    return [data[a + 1 : b] for a, b in zip(ends, ends[1:])]


def encode_samples(docs: DataFrame, model: bytes, id_col: str = "doc_id", text: str = "text", k: int = 2) -> DataFrame:
    """``k`` different random segmentations of every text with the vocabulary of a SentencePiece model.

    Returns ``id_col``, ``rank`` (from 1), ``pieces`` (piece ids), ``log_prob``,
    ``inclusion`` and ``restored``: whether the pieces decode to exactly the text.
    Texts with fewer than ``k`` segmentations have fewer rows; null and empty
    texts have one, the word mark alone. The draw depends on the id only, so
    repeated rows repeat their segmentations.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = load_vocabulary(shared.value)
        for batch in batches:
            keys = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            texts, out, size = batch.column(2).cast(pa.binary()), [], 0

            def rows() -> pa.RecordBatch:
                taken = pa.array([s.row for s in out], pa.int64())
                flat = pa.array(np.concatenate([np.zeros(0, np.int32), *(s.pieces for s in out)]))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(s.pieces) for s in out)]), pa.int32()), flat)
                same = [got == (texts[s.row].as_py() or b"") for s, got in zip(out, decode(v, [s.pieces for s in out]))]
                columns = [batch.column(0).take(taken), pa.array([s.rank for s in out], pa.int32()), lists, pa.array([s.log_prob for s in out]), pa.array([s.inclusion for s in out]), pa.array(same)]
                return pa.RecordBatch.from_arrays(columns, ["id", "rank", "pieces", "log_prob", "inclusion", "restored"])

            for s in sample_segmentations(v, texts, keys, k):
                out.append(s)
                size += len(s.pieces)
                if size > _HELD:
                    yield rows()
                    out, size = [], 0
            if out:
                yield rows()

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, rank int, pieces array<int>, log_prob double, inclusion double, restored boolean").withColumnRenamed("id", id_col)
