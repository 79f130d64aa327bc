"""Set-similarity join of documents on word n-grams, with token-combination prefixes.

Every document is the set of its word shingles. Shingles have one global order,
rare ones first. Two sets that are similar enough must share a token within
short prefixes of that order, so only prefixes are indexed. Frequent shingles
are split into classes from which only pairs of tokens are indexed: a document
extends its prefix by the tokens that this costs, and documents that share just
one common phrase never meet. Candidates are then verified on the whole sets.

The result is the connected components of all links. Pairs inside a component
that is already known need no check, so large groups of near copies are joined
to one member per round instead of in all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.components import connected_components
from lendwise.llm.words import mix, shingle_sets
from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage, release

#: Slots of the frequency table; its size does not depend on the data.
SLOT_BITS = 18
#: So many of the largest groups of equal sets are known to every task.
LARGEST_GROUPS = 10_000
#: Size of the bitmaps that rule out most pairs before whole sets are compared.
BITMAP_LONGS = 8
_CHUNK = 1 << 12


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _fingerprint(shingles: np.ndarray) -> bytes:
    """Equal for equal sets only."""
    return shingles.sum().tobytes() + mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().tobytes()


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each of some buckets, whether it holds an odd number of shingles, as bits.

    Every bucket in which two bitmaps differ holds a shingle that the sets do not share.
    """
    odd = np.bincount((shingles & np.uint64(64 * BITMAP_LONGS - 1)).astype(np.int64), minlength=64 * BITMAP_LONGS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _lists(arrays: list[np.ndarray], kind: type) -> pa.Array:
    """An Arrow column with one list per array."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, kind), *arrays])))


def _survey(docs: DataFrame, size: int) -> DataFrame:
    """Size, fingerprint and bitmap of every document's set, and rows with each task's count of shingles per slot."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "mark", "bits", "chunk", "counts"]
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            sizes, marks, bits = [], [], []
            for _, shingles in shingle_sets(batch.column(1), size):
                np.add.at(total, _slots(shingles), 1)
                sizes.append(len(shingles))
                marks.append(_fingerprint(shingles))
                bits.append(_bitmap(shingles))
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), _lists(bits, np.int64), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.list_(pa.int64()))], names)
        chunks = list(total.reshape(-1, _CHUNK)) if total.any() else []
        none = [pa.nulls(len(chunks), t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(len(chunks)), pa.int32()), _lists(chunks, np.int64)], names)

    return docs.mapInArrow(survey, "id long, n long, mark binary, bits array<bigint>, chunk int, counts array<bigint>")


def _judge(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Whether the texts ``s`` and ``t`` of each pair ``a``, ``b`` are similar enough, by their whole sets."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for (_, s), (_, t) in zip(shingle_sets(batch.column("s"), size), shingle_sets(batch.column("t"), size), strict=True):
                common = np.intersect1d(s, t, assume_unique=True).size
                linked.append(common * (100 + percent) >= (s.size + t.size) * percent)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return pairs.select("a", "b", "s", "t").mapInArrow(judge, "a long, b long, linked boolean")


def _frequencies(survey: DataFrame) -> np.ndarray:
    """Documents per slot of shingle hashes, over the whole corpus; the table has a fixed size."""
    counts = survey.where("chunk IS NOT NULL").select("chunk", F.posexplode("counts").alias("at", "n"))
    rows = counts.groupBy((F.col("chunk") * _CHUNK + F.col("at")).alias("slot")).agg(F.sum("n").alias("n")).where("n > 0").toPandas()
    out = np.zeros(1 << SLOT_BITS, np.int64)
    out[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def prefix_signatures(shingles: np.ndarray, counts: np.ndarray, limit: float, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of one set, each with the number of its tokens that a partner cannot share.

    Two sets with a Jaccard similarity of ``percent`` or more have a key in common.
    """
    n = len(shingles)
    order = np.lexsort((shingles, counts))
    tokens, frequent = shingles[order], counts[order] > limit
    rare = n - int(frequent.sum())
    needed = n - -(-percent * n // 100) + 1
    single = min(rare, needed)
    keys, before = [mix(tokens[:single])], [np.arange(single)]
    if single < needed and n > 1:
        width = 1.01 * math.log(100 / percent)
        band = int(math.log(n) / width)
        tail = tokens[rare:]
        for level in (band, band + 1):
            # Documents of two neighbouring size bands meet here, so both divide frequent tokens alike.
            classes = (tail % np.uint64(max(1, int(math.exp((level - 1) * width)) // 8))).astype(np.int64)
            again = np.ones(len(tail), bool)
            again[np.unique(classes, return_index=True)[1]] = False
            length = int(np.searchsorted(np.cumsum(again), needed - rare)) + 1
            by_class = np.lexsort((tail[:length], classes[:length]))
            t, c = tail[by_class], classes[by_class]
            gap = 1
            while gap < len(t) and (same := c[gap:] == c[:-gap]).any():
                pair = mix(t[:-gap][same] + np.uint64(level)) ^ t[gap:][same]
                keys.append(mix(pair))
                before.append(np.full(len(pair), rare))
                gap += 1
    return np.concatenate(keys), np.concatenate(before)


def _index(docs: DataFrame, size: int, percent: int, frequencies: np.ndarray, copied: dict[bytes, int]) -> DataFrame:
    """Index keys of the documents' sets. Of those in ``copied``, only the document named there has keys."""
    limit = 2 * frequencies.mean() + 50
    shared = docs.sparkSession.sparkContext.broadcast((frequencies, copied))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = shared.value
        for batch in batches:
            ids = batch.column(0).to_pylist()
            owners, sizes, keys, skips = [], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, shingles in shingle_sets(batch.column(1), size):
                if len(shingles) and known.get(_fingerprint(shingles), ids[row]) == ids[row]:
                    key, skip = prefix_signatures(shingles, counts[_slots(shingles)], limit, percent)
                    keys.append(key)
                    skips.append(skip)
                    owners.append(ids[row])
                    sizes.append(len(shingles))
            times = [len(k) for k in keys[1:]]
            columns = np.concatenate(keys).view(np.int64), np.repeat(np.array(owners, np.int64), times), np.repeat(np.array(sizes, np.int32), times), np.concatenate(skips).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "n", "skip"])

    return docs.where("id IS NOT NULL").mapInArrow(index, "key long, id long, n int, skip int")


def _possible(percent: int):
    """Whether sets of these sizes can be similar when they share none of the skipped tokens."""
    shared = F.least(F.col("x.n") - F.col("x.skip"), F.col("y.n") - F.col("y.skip"))
    return shared * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` % similar (Jaccard).

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that
    can be reached over links, for every row of ``docs``. Words are separated by
    ASCII white space and compared without the case of A-Z. A text shorter than
    one shingle counts as one; null and blank texts are similar to nothing. Rows
    that repeat an id are grouped each by its own text. A row without an id gets
    no component. Other columns of ``docs`` are not looked at.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    survey = cut_lineage(_survey(docs, size))
    profiles = survey.where("mark IS NOT NULL").select("id", "n", "mark", "bits")
    # Equal sets are one node, named by its smallest id. The largest groups of copies never reach the index.
    nodes = profiles.where("id IS NOT NULL AND n > 0").groupBy("mark").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    copied = {bytes(r.mark): r.node for r in nodes.where("copies > 1").orderBy(F.desc("copies"), "node").limit(LARGEST_GROUPS).collect()}
    index = _index(docs, size, percent, _frequencies(survey), copied)
    met = index.withColumn("m", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("m > 1")
    node_of = profiles.join(nodes, "mark").select("id", "node").distinct()
    members = cut_lineage(met.join(node_of, "id").select("key", "node", "n", "skip").distinct())

    tested, judged = None, []
    labels = docs.sparkSession.createDataFrame([], "node long, component long")
    while True:
        renamed = labels.withColumnRenamed("node", "labelled")
        named = members.join(renamed, F.col("node") == F.col("labelled"), "left").withColumn("component", F.coalesce("component", "node"))
        hubs = named.groupBy("key").agg(F.min("component").alias("hub"), F.max("component").alias("last"), F.count(F.lit(1)).alias("m")).where("hub < last").drop("last")
        mixed = cut_lineage(named.join(hubs, "key"))
        work = mixed.groupBy("m").agg(F.sum(F.expr("IF(component <> hub, m, 0)")).alias("pairs"), F.count(F.lit(1)).alias("rows")).agg(F.sum("pairs"), F.sum("rows")).first()
        if not work[1]:
            break
        complete = work[0] <= 16 * work[1] or (tested is not None and not merged)
        others = mixed.where("component <> hub").alias("x")
        if complete:
            met = others.join(mixed.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & _possible(percent))
        else:
            centre = mixed.where("component = hub").groupBy("key").agg(F.min(F.struct("node", "n", "skip")).alias("c")).select("key", "c.*")
            met = others.join(centre.alias("y"), (F.col("x.key") == F.col("y.key")) & _possible(percent))
        pairs = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested.select("a", "b"), ["a", "b"], "left_anti")
        profile = lambda end, n, bits: profiles.where("n > 0").select(F.col("id").alias(end), F.col("n").alias(n), F.col("bits").alias(bits))
        apart = F.aggregate(F.zip_with("s", "t", lambda s, t: F.bit_count(s.bitwiseXOR(t))), F.lit(0), lambda x, y: x + y)
        pairs = pairs.join(profile("a", "m", "s"), "a").join(profile("b", "n", "t"), "b")
        pairs = cut_lineage(pairs.where(apart * (100 + percent) <= (F.col("m") + F.col("n")) * (100 - percent)).select("a", "b").distinct())
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        # Texts are sent, not their sets: shingle hashes take several times the room.
        near = docs.join(ends, "id", "left_semi")
        both = pairs.join(near.select(F.col("id").alias("a"), F.col("text").alias("s")), "a").join(near.select(F.col("id").alias("b"), F.col("text").alias("t")), "b")
        found = cut_lineage(_judge(both, size, percent))
        release(mixed, pairs)
        judged.append(found)
        tested = found if tested is None else tested.union(found)
        merged = bool(found.where("linked").head(1))
        if merged:
            labels = connected_components(tested.where("linked").select("a", "b"))
        if complete:
            break
    release(members, *judged)

    grouped = nodes.select("mark", "node").join(labels, "node", "left").select("mark", F.coalesce("component", "node").alias("component_id"))
    return profiles.join(grouped, "mark", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.expr("IF(id IS NULL, NULL, coalesce(component_id, id))").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id names their group, and rows without an id; repeated rows stay once."""
    # Stored tables have a known size: all documents are shuffled once at most, and not to meet a few repeated ids.
    dropped = cut_lineage(groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct())
    repeated = cut_lineage(groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col))
    once = docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return docs.join(repeated, id_col, "left_anti").unionByName(once).join(dropped, id_col, "left_anti").select(docs.columns)
