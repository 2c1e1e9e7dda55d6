"""Documents linked by the Jaccard similarity of their word shingles, exactly and without listing all pairs.

Two sets at or above the threshold share some of their rarest shingles (their prefixes), in any order
of the shingles that is the same for all documents. At a high threshold they even share two that follow
each other in that order, which unrelated texts hardly ever do, however many there are. Such a couple is
a key; at a low threshold each shingle is one. The join works in three steps:

1. A pass over all texts finds the shingles that are common, so that prefixes hold rare ones.
2. Prefixes are dealt out by key. Documents of similar size that meet there become candidates. A key of
   many documents links each with the first only, and a batch sends it on once, so neither pairs nor
   rows pile up.
3. Candidates are compared in groups. Within a group, an index lists for each shingle its documents
   by set size. Sizes and positions rule out stretches of a list unread, and the overlaps of one
   document give bounds for those of documents similar to it, so most pairs need no comparison.
   Pairs that are known to be connected already are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.llm.components import connected_components
from orcaspark.llm.words import Texts, mixed, shingle_sets, slices, windows, words_of
from orcaspark.session import checkpointed

HASHED_BYTES = 1 << 21  # text whose words are held at once
SLOT_BITS = 24  # the table of common shingles has 2**24 one-byte entries, whatever the input's size
BUCKET_ENTRIES = 1 << 18  # keys a bucket holds on average, or twice as many couples
PAIRED_PERCENT = 67  # from this similarity on, a key is two shingles that follow each other
LIST_LENGTH = 16  # documents of one key that are paired with each other; of more, each with the first
BATCH_LENGTH = 16  # documents of one key that a batch sends on; of more, the first
MANY = 1 << 40
GROUP_SHINGLES = 1 << 21  # shingles compared together in one task
BROADCAST_ROWS = 1 << 20  # candidates whose groups are sent to every task (16 bytes each)


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's first shingles must be looked at to meet every set that is similar enough."""
    return size - (size * percent + 99) // 100 + 1


def key_shingles(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's first shingles make its keys.

    Similar sets differ in at most ``100 - percent`` percent of the larger one. Among twice as many shingles
    and two more, some two that both sets hold therefore follow each other in both.
    """
    if percent < PAIRED_PERCENT:
        return prefix_length(size, percent)
    return np.minimum(size, size * 2 * (100 - percent) // 100 + 2)


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """A level per hash slot (0: rare, n: about 2**n occurrences) and the number of words of all texts.

    A task reports only slots that stand out from its average, so few rows are summed. The levels
    decide the order of comparison and never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, words = np.zeros(1 << SLOT_BITS, np.int32), 0
        for batch in slices(batches, "text"):
            found = words_of(Texts.of(batch["text"]))
            slots = (windows(found.hashes, width) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            np.add.at(seen, slots, 1)
            words += len(found.hashes)
        mean = words / len(seen)
        high = np.flatnonzero(seen > mean + 5 * mean**0.5 + 1)
        slot, n = np.append(high, -1), np.append(seen[high], words)
        yield pa.record_batch({"slot": pa.array(slot, pa.int32()), "n": pa.array(n, pa.int64())})

    found = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    slots = found[found.slot >= 0]
    levels[slots.slot.to_numpy(np.int64)] = np.log2(slots.n.to_numpy(np.float64)).astype(np.uint8)
    return levels, int(found.n[found.slot < 0].sum())


def prefixes(texts: pa.Array, levels: np.ndarray, width: int, percent: int) -> tuple[np.ndarray, ...]:
    """Of each text: its set's size and the rank of its last prefix shingle; then the keys of all prefixes and their texts."""
    parts = slices([pa.record_batch({"text": texts})], "text", HASHED_BYTES)
    shingles, sizes = map(np.concatenate, zip(*(shingle_sets(words_of(Texts.of(part["text"])), width) for part in parts)))
    rank = levels[(shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    for i in np.unique(np.searchsorted(ends, np.flatnonzero(rank), "right")):
        own = slice(starts[i], ends[i])
        order = np.argsort(rank[own], kind="stable")
        shingles[own], rank[own] = shingles[own][order], rank[own][order]
    taken = np.where(sizes > 0, key_shingles(sizes, percent), 0)
    paired = percent >= PAIRED_PERCENT
    count = np.where(taken > 1, taken - 1, taken) if paired else taken
    owner = np.repeat(np.arange(len(sizes)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + starts[owner]
    last = np.maximum(starts + taken - 1, 0)
    reach = np.zeros(len(sizes), np.int64)
    if len(shingles):
        last = np.minimum(last, len(shingles) - 1)
        reach = (rank[last].astype(np.int64) << 55) | (shingles[last] >> np.uint64(9)).astype(np.int64)
    keys = mixed(shingles[at])
    if paired:
        keys = mixed(keys + shingles[np.minimum(at + 1, ends[owner] - 1)])
    return sizes, reach, keys, owner


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted keys: where each distinct key begins, and how often it occurs."""
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return begins, np.diff(np.append(begins, len(keys)))


def meetings(keys: np.ndarray, docs: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of documents that share keys, with how many.

    A key of many documents, or one marked hot, links each of them with its first only; such a pair
    counts as sharing ``MANY``.
    """
    order = np.lexsort((docs, keys))
    keys, docs, hot = keys[order], docs[order], hot[order]
    names, docs = np.unique(docs, return_inverse=True)
    begins, lengths = runs(keys)
    if not len(keys):
        return names, names, names
    star = np.repeat((lengths > LIST_LENGTH) | np.logical_or.reduceat(hot, begins), lengths)
    heads = docs[np.repeat(begins, lengths)]
    starred = np.unique(docs[star] * len(names) + heads[star])
    few, few_keys = docs[~star], keys[~star]
    pairs = []
    for step in range(1, min(LIST_LENGTH, len(few))):
        same = few_keys[step:] == few_keys[:-step]
        if not same.any():
            break
        a, b = few[step:][same], few[:-step][same]
        pairs.append(np.maximum(a, b) * len(names) + np.minimum(a, b))
    pairs, shared = np.unique(np.concatenate(pairs), return_counts=True) if pairs else (starred[:0], starred[:0])
    pairs, shared = np.concatenate([pairs, starred]), np.concatenate([shared, np.full(len(starred), MANY)])
    return names[pairs // len(names)], names[pairs % len(names)], shared


def candidates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (doc_id, n_shingles, reach, other, shared): each document once, and pairs that share prefix shingles."""
    levels, words = common_shingles(docs, width)
    bits = max(0, int(np.ceil(np.log2(max(1, words * (100 - percent) / 100 / BUCKET_ENTRIES)))))
    common = docs.sparkSession.sparkContext.broadcast(levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            sizes, reach, keys, owner = prefixes(batch["text"], common.value, width, percent)
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], ids[owner[order]]
            begins, lengths = runs(keys)
            hot = np.repeat(lengths > BATCH_LENGTH, lengths)
            heads = np.repeat(owner[begins], lengths) if len(keys) else owner
            stars = np.unique(np.stack([owner[hot], heads[hot]]), axis=1)
            first = np.zeros(len(keys), bool)
            first[begins] = True
            sent = first | ~hot
            keys, owner, hot = keys[sent], owner[sent], hot[sent]
            limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else []
            cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
            part = lambda values: [values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            # Within a bucket 32 bits tell keys apart well enough; bytes of equal weight lie together, as they compress better.
            short = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
            planes = owner.view(np.uint8).reshape(-1, 8)
            own = int(ids[0]) % (1 << bits)
            infos = [None] * (1 << bits)
            infos[own] = np.concatenate([ids, sizes, reach]).tobytes()
            edges = [None] * (1 << bits)
            edges[own] = stars.tobytes()
            yield pa.record_batch(
                {
                    "bucket": pa.array(range(1 << bits), pa.int32()),
                    "keys": pa.array(part(short), pa.binary()),
                    "docs": pa.array([planes[a:b].T.tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    "hot": pa.array(part(hot), pa.binary()),
                    "own": pa.array(infos, pa.binary()),
                    "stars": pa.array(edges, pa.binary()),
                }
            )

    def meet(rows: pa.Table) -> pa.Table:
        column = lambda name: [x for x in rows[name].to_pylist() if x is not None]
        whole = lambda name, kind: np.frombuffer(b"".join(column(name)), kind)
        table = lambda name, n: np.concatenate(
            [np.zeros((n, 0), np.int64), *(np.frombuffer(x, np.int64).reshape(n, -1) for x in column(name))], axis=1
        )
        planes = [np.zeros((8, 0), np.uint8), *(np.frombuffer(x, np.uint8).reshape(8, -1) for x in column("docs"))]
        docs = np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(np.int64).ravel()
        a, b, shared = meetings(whole("keys", np.uint32), docs, whole("hot", bool))
        own, stars = table("own", 3), table("stars", 2)
        a, b = np.concatenate([a, stars[0]]), np.concatenate([b, stars[1]])
        shared = np.concatenate([shared, np.full(stars.shape[1], MANY)])
        none = lambda n: pa.nulls(n, pa.int64())
        join = lambda x, y: pa.chunked_array([pa.array(x, pa.int64()), pa.array(y, pa.int64())])
        return pa.table(
            {
                "doc_id": join(own[0], a),
                "n_shingles": join(own[1], none(len(a))),
                "reach": join(own[2], none(len(a))),
                "other": join(none(own.shape[1]), b),
                "shared": join(none(own.shape[1]), shared),
            }
        )

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "bucket int, keys binary, docs binary, hot binary, own binary, stars binary")
    schema = "doc_id long, n_shingles long, reach long, other long, shared long"
    return checkpointed(dealt.groupBy("bucket").applyInArrow(meet, schema))


def promising(found: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between documents that may be similar enough, by sizes and shared keys.

    Keys of single shingles are also counted: beyond its prefix, the set whose prefix ends earlier in the common
    order bounds what is left to share.
    """
    pairs = found.filter("other is not null and other <> doc_id").groupBy(
        F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")
    )
    pairs = pairs.agg(F.sum("shared").alias("shared"))
    side = lambda name: sizes.select(
        F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("reach").alias(f"reach_{name}")
    )
    rest = {x: F.ceil(F.col(f"n_{x}") * percent / 100) - 1 for x in "ab"}
    left = (
        F.when(F.col("reach_a") < F.col("reach_b"), rest["a"])
        .when(F.col("reach_b") < F.col("reach_a"), rest["b"])
        .otherwise(F.greatest(rest["a"], rest["b"]))
    )
    both = F.col("n_a") + F.col("n_b")
    enough = (F.col("shared") + left) * (100 + percent) >= both * percent
    alike = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    close = alike if percent >= PAIRED_PERCENT else alike & enough
    return pairs.join(side("a"), "a").join(side("b"), "b").filter((F.col("shared") >= MANY) | close).select("a", "b")


class Group:
    """Sets compared with each other; ``roots`` says which are connected."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        self.percent, self.sizes = percent, sizes
        _, self.tokens, count = np.unique(shingles, return_inverse=True, return_counts=True)
        self.count = count
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.mark = np.zeros(len(count), bool)
        self.roots = np.arange(len(sizes))
        self.members = {i: [i] for i in range(len(sizes))}
        self.tested: set[tuple[int, int]] = set()

    def lists(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shingle in the prefix of several sets: those sets by size, and the shingle's places in them."""
        shared = np.flatnonzero(self.sizes > 0)
        owner = np.repeat(shared, self.sizes[shared])
        order = np.lexsort((self.tokens, self.count[self.tokens], owner))
        place = np.arange(len(owner)) - self.starts[owner]
        ranked = self.tokens[order]
        kept = (place < prefix_length(self.sizes[owner], self.percent)) & (self.count[ranked] > 1)
        token, owner, place = ranked[kept], owner[kept], place[kept]
        order = np.lexsort((owner, self.sizes[owner], token))
        token, owner, place = token[order], owner[order], place[order]
        cuts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1], [True]])) if len(token) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                yield owner[a:b], place[a:b]

    def overlap(self, x: int, others: np.ndarray) -> np.ndarray:
        """The number of shingles that set ``x`` shares with each of the others."""
        own = self.tokens[self.starts[x] : self.ends[x]]
        self.mark[own] = True
        found = np.array([np.count_nonzero(self.mark[self.tokens[self.starts[y] : self.ends[y]]]) for y in others.tolist()])
        self.mark[own] = False
        return found

    def least(self, x: int, others: np.ndarray) -> np.ndarray:
        """The smallest overlap at which set ``x`` and each of the others are similar enough."""
        return -(-self.percent * (self.sizes[x] + self.sizes[others]) // (100 + self.percent))

    def join(self, x: int, linked: np.ndarray) -> None:
        for y in linked.tolist():
            a, b = self.roots[x], self.roots[y]
            if a != b:
                if len(self.members[a]) < len(self.members[b]):
                    a, b = b, a
                gone = self.members.pop(b)
                self.roots[gone] = a
                self.members[a] += gone

    def connect(self) -> np.ndarray:
        """Compare what may be similar and is not yet connected."""
        for docs, places in self.lists():
            overlaps: dict[int, dict[int, int]] = {}
            for i in range(len(docs) - 1):
                if (self.roots[docs] == self.roots[docs[i]]).all():
                    break
                x = int(docs[i])
                to = i + 1 + int(np.searchsorted(self.sizes[docs[i + 1 :]], self.sizes[x] * 100 // self.percent, "right"))
                others = docs[i + 1 : to]
                room = np.minimum(self.sizes[x] - places[i], self.sizes[others] - places[i + 1 : to])
                others = others[(self.roots[others] != self.roots[x]) & (room >= self.least(x, others))]
                others = np.array([y for y in others.tolist() if (x, y) not in self.tested and (y, x) not in self.tested], int)
                if not len(others):
                    continue
                self.tested.update((x, y) for y in others.tolist())
                others = self.derived(x, others, overlaps)
                if len(others):
                    shares = self.overlap(x, others)
                    overlaps[x] = dict(zip(others.tolist(), shares.tolist()))
                    self.join(x, others[shares >= self.least(x, others)])
        return self.roots

    def derived(self, x: int, others: np.ndarray, overlaps: dict[int, dict[int, int]]) -> np.ndarray:
        """Settle what follows from the overlaps of a set similar to ``x``; return the undecided others.

        If ``x`` shares s shingles with ``base``, its overlap with any set lies between that of ``base``
        less what ``base`` has alone and that of ``base`` plus what ``x`` has alone.
        """
        base = next((b for b, known in overlaps.items() if x in known and self.roots[b] == self.roots[x]), None)
        if base is None:
            return others
        known, share = overlaps[base], overlaps[base][x]
        at = np.array([known.get(y, -1) for y in others.tolist()])
        least = self.least(x, others)
        sure = (at >= 0) & (at - (self.sizes[base] - share) >= least)
        never = (at >= 0) & (at + (self.sizes[x] - share) < least)
        self.join(x, others[sure])
        return others[~sure & ~never]


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per document id.

    ``docs`` needs ``doc_id`` (integer) and ``text``. Two documents link when their sets of distinct
    ``width``-word shingles (ASCII lower case) have 100 * intersection >= percent * union; the
    component is named by the smallest id that links reach. Texts of fewer words are one shingle;
    null texts and texts without words have no shingles and no links. Rows without an id are left
    out. Rows that repeat an id count as one document, linked with all that either row links with.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    found = candidates(docs, width, percent)
    sizes = found.filter("other is null").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("reach").alias("reach"))
    near = connected_components(promising(found, sizes, percent))
    near = checkpointed(near.join(sizes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    parts = near.groupBy("component").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts"))
    count, shingles = near.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    groups = min(count, shingles // (GROUP_SHINGLES // 16)) + 1

    # A component too large for one task is cut into parts, and each pair of parts is one group.
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, part), F.greatest(k, part)))
    placed = near.join(parts, "component").select(
        F.col("node").alias("doc_id"),
        F.explode(
            F.when(F.col("parts") > 1, F.transform(pair, lambda p: F.xxhash64("component", p)))
            .otherwise(F.array(F.pmod(F.xxhash64("component"), F.lit(groups))))
        ).alias("group"),
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids = rows["doc_id"].to_numpy()
        shingles, sizes = shingle_sets(words_of(Texts.of(rows["text"].combine_chunks())), width)
        roots = Group(shingles, sizes, percent).connect()
        apart = roots != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[apart], pa.int64()), "b": pa.array(ids[roots[apart]], pa.int64())})

    # Rows of ``placed`` are two numbers; below the limit they are sent to the texts, not the texts to them.
    rows = near.join(parts, "component").agg(F.coalesce(F.sum("parts"), F.lit(0))).first()[0]
    placed = F.broadcast(placed) if rows <= BROADCAST_ROWS else placed
    links = docs.join(placed, "doc_id").groupBy("group").applyInArrow(compare, "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "doc_id")
    return sizes.join(linked, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
