"""Near-duplicate documents: all pairs of texts that share enough of their word shingles.

Two texts are linked if the Jaccard similarity of their shingle sets reaches the
threshold; linked texts form components. The join is exact and runs in four steps:

1. Texts with equal sets become one class, so copies cost nothing further.
2. A text whose shingles hardly occur elsewhere cannot be linked and is left out.
   This looks at a part of each set, the smallest hashes: linked sets share a known
   least number of those.
3. Linked classes share one of the smallest hashes. Those that share one with few others
   are compared in pairs. Those that share one with many form candidate groups. Groups are
   cut into blocks of bounded size, and each pair of blocks is searched by one task. A group
   that chains of shared hashes have made large is broken up into one for each hash.
4. A search looks up a set in inverted lists, counts the overlap from the short lists
   and probes the long ones only for sets that can still reach the threshold. What
   it finds leaves the lists, so large families of copies need few looks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import documents, share, ship_code
from rivulet.llm.shingles import shingles
from rivulet.operators.graphs import component_roots
from rivulet.session import staged

#: Similarity in percent.
THRESHOLD = 75


def least_overlap(size: int) -> int:
    """Shingles that a set of this size shares at least with any set linked to it."""
    return -(-size * THRESHOLD // 100)


def wide_prefix(found: np.ndarray) -> tuple[np.ndarray, int]:
    """The smallest hashes of a set, and how many of them each linked set has among its own smallest."""
    least = least_overlap(len(found))
    part = found[:len(found) - least + max(1, len(found) // 4)].copy()  # a view would keep the whole set in memory
    return part, max(1, least // 4)  # linked sets can be smaller


class InvertedLists:
    """For each shingle of the indexed sets, the sets that have it."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        owners = np.repeat(members, [len(sets[m]) for m in members])
        tokens = np.concatenate([sets[m] for m in members])
        order = np.argsort(tokens, kind="stable")
        self.owners, tokens = owners[order], tokens[order]
        self.tokens, self.starts = np.unique(tokens, return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))
        self.sizes = np.array([len(s) for s in sets])
        self.members = len(members)

    def linked(self, query: np.ndarray, unseen: np.ndarray) -> np.ndarray:
        """Unseen sets that reach the threshold with ``query``."""
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        least = least_overlap(len(query))
        if len(at) < least:
            return at[:0]
        at = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        held = min(least - 1, int(least / (0.05 * np.log2(self.members + 2) + 1)))
        short, long = at[:len(at) - held], at[len(at) - held:]
        merged = np.concatenate([self.owners[self.starts[k]:self.ends[k]] for k in short])
        counts = np.bincount(merged[unseen[merged]], minlength=len(self.sizes))
        found = np.flatnonzero(counts >= least - held)
        overlap = counts[found]
        for left, k in zip(range(held, 0, -1), long):
            if not len(found):
                break
            possible = overlap + left >= least
            found, overlap = found[possible], overlap[possible]
            owners = self.owners[self.starts[k]:self.ends[k]]
            place = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            overlap = overlap + (owners[place] == found)
        union = len(query) + self.sizes[found] - overlap
        return found[100 * overlap >= THRESHOLD * union]


def components(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first set of its component. Sets that are found leave the search at once."""
    label, unseen = np.arange(len(sets)), np.ones(len(sets), bool)
    lists, left = InvertedLists(sets, np.arange(len(sets))), len(sets)
    for first in range(len(sets)):
        if not unseen[first]:
            continue
        unseen[first], left, open_ = False, left - 1, [first]
        while open_ and left:
            if 2 * left < lists.members:
                lists = InvertedLists(sets, np.flatnonzero(unseen))
            found = lists.linked(sets[open_.pop()], unseen)
            unseen[found], label[found] = False, first
            left -= len(found)
            open_ += found.tolist()
    return label


def _set_ids(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, int]]:
    for k, text in enumerate(batch["text"]):
        found = shingles(text.encode("utf-8", "replace"))
        yield k, found, int(np.bitwise_xor.reduce(found * np.uint64(0xD6E8FEB86659FD93) ^ (found >> np.uint64(32)))
                            if len(found) else 0)


#: Documents and characters of text that are packed together, which bounds the memory of a task.
MOST_TEXTS, MOST_CHARACTERS = 4000, 2 << 20


def text_slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Cuts a batch into parts of a bounded number of texts and characters; a longer text is a part of its own."""
    size = batch["text"].str.len().to_numpy()
    first = held = 0
    for k, n in enumerate(size):
        if k > first and (k - first == MOST_TEXTS or held + n > MOST_CHARACTERS):
            yield batch.iloc[first:k]
            first, held = k, 0
        held += n
    if len(batch):
        yield batch.iloc[first:]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


#: Hashes in more sets than ``COMMON`` are put last in the order of a set's hashes, ``MOST_COMMON`` of them at most.
#: Which ones are does not change the links, only how many sets are compared.
COMMON, MOST_COMMON = 40, 200_000


def sorted_postings(tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of 40 bits and their sets in order, each pair once."""
    if len(owner) and int(owner.max()) >> 24:  # too many sets to be sorted together with the hashes
        order = np.lexsort((owner, tokens))
        tokens, owner = tokens[order], owner[order]
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1]))
        return tokens[new], owner[new]
    keys = tokens << np.uint64(24)
    keys |= owner.astype(np.uint64)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys >> np.uint64(24), (keys & np.uint64(0xFFFFFF)).astype(np.int32)


def bucketed(tokens: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash and 40 more bits of it."""
    width = -(-(1 << 64) // buckets)
    bucket = tokens // np.uint64(width)
    return bucket, (tokens - bucket * np.uint64(width)) >> np.uint64(max(0, width.bit_length() - 40))


def shared_counts(docs: DataFrame, buckets: int) -> tuple[DataFrame, np.ndarray]:
    """Sets that can have a link, as ``set_id``, and the most common hashes.

    A set can have one only if enough of its smallest hashes occur in other sets too. Hashes travel packed,
    one row for each bucket of hashes and batch of documents, and so do the counts.
    """
    targets = buckets // 4 + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in text_slices(batch):
                sets = {}
                for _, found, set_id in _set_ids(some):
                    if len(found):
                        sets[set_id] = wide_prefix(found)
                if not sets:
                    continue
                ids = np.array([_signed(s) for s in sets], np.int64)
                needs = np.array([need for _, need in sets.values()], np.int32)
                tokens = np.concatenate([p for p, _ in sets.values()])
                owner = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(p) for p, _ in sets.values()])
                order = np.argsort(tokens)
                tokens, owner = tokens[order], owner[order]
                bucket, rest = bucketed(tokens, buckets)
                cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets))), len(bucket))
                rows = []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    used, local = np.unique(owner[a:b], return_inverse=True)
                    rows.append((int(bucket[a]), ids[used].tobytes(), needs[used].tobytes(),
                                 (rest[a:b] >> np.uint64(8)).astype(np.uint32).tobytes(),
                                 rest[a:b].astype(np.uint8).tobytes(), local.astype(np.uint16).tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "ids", "needs", "high", "low", "owner"])

    def count(part: pd.DataFrame) -> pd.DataFrame:
        ids = [np.frombuffer(x, np.int64) for x in part["ids"]]
        first = np.cumsum([0] + [len(i) for i in ids[:-1]])
        ids, place = np.unique(np.concatenate(ids), return_inverse=True)
        needs = np.zeros(len(ids), np.int32)
        needs[place] = np.frombuffer(b"".join(part["needs"]), np.int32)
        place = place.astype(np.int32)
        owner = np.concatenate([place[f:][np.frombuffer(x, np.uint16)] for x, f in zip(part["owner"], first)])
        tokens = np.frombuffer(b"".join(part["high"]), np.uint32).astype(np.uint64)
        tokens <<= np.uint64(8)
        tokens |= np.frombuffer(b"".join(part["low"]), np.uint8)
        tokens, owner = sorted_postings(tokens, owner)  # a set counts once for each hash
        new = np.append(True, tokens[1:] != tokens[:-1])
        sizes = np.diff(np.append(np.flatnonzero(new), len(new)))
        shared = np.bincount(owner[np.repeat(sizes > 1, sizes)], minlength=len(ids))
        rows = []
        target = ids % targets
        for t in np.unique(target[shared > 0]):
            some = (target == t) & (shared > 0)
            rows.append((int(t), ids[some].tobytes(), needs[some].tobytes(), shared[some].astype(np.int32).tobytes()))
        many = sizes > COMMON
        common = tokens[new][many] | np.uint64(int(part["bucket"].iloc[0]) << 40)
        rows.append((-1, common.tobytes(), b"", sizes[many].astype(np.int32).tobytes()))
        return pd.DataFrame(rows, columns=["target", "ids", "needs", "shared"])

    def total(part: pd.DataFrame) -> pd.DataFrame:
        ids, place = np.unique(np.frombuffer(b"".join(part["ids"]), np.int64), return_inverse=True)
        needs = np.zeros(len(ids), np.int32)
        needs[place] = np.frombuffer(b"".join(part["needs"]), np.int32)
        shared = np.bincount(place, weights=np.frombuffer(b"".join(part["shared"]), np.int32))
        return pd.DataFrame({"set_id": ids[shared >= needs]})

    def by_size(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, sizes in zip(batch["ids"], batch["shared"]):
                yield pd.DataFrame({"token": np.frombuffer(ids, np.int64), "sets": np.frombuffer(sizes, np.int32)})

    packed = docs.select("text").mapInPandas(
        pack, "bucket long, ids binary, needs binary, high binary, low binary, owner binary")
    counts = staged(packed.groupBy("bucket").applyInPandas(count, "target long, ids binary, needs binary, shared binary"),
                    "shared-shingles")
    common = (counts.where("target = -1").select("ids", "shared").mapInPandas(by_size, "token long, sets int")
              .orderBy(F.desc("sets"), "token").limit(MOST_COMMON).toPandas()["token"].to_numpy(np.int64))
    likely = counts.where("target >= 0").groupBy("target").applyInPandas(total, "set_id long")
    return likely, np.sort(common.view(np.uint64))


#: A hash has few sets if they are at most this part of a block.
FEW = 100


def linked_pairs(sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Links, as ``src`` and ``dst``, between sets that have a hash of ``postings`` (``set_id``, ``size``, ``hash``) in common.

    Every two such sets are compared once, so no hash may have many sets. Hashes of one passage mostly have the
    same sets and are looked at together.
    """
    members = postings.groupBy("hash").agg(F.sort_array(F.collect_set(F.struct("size", "set_id"))).alias("members"))
    pairs = (members.select("members").distinct().select(F.explode("members").alias("a"), "members")
             .select("a", F.explode("members").alias("b"))
             .where((F.col("a") < F.col("b")) & (100 * F.col("a.size") >= THRESHOLD * F.col("b.size")))
             .select(F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst")).distinct())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for few, many in zip(batch["few"], batch["many"]):
                few, many = np.frombuffer(few, np.uint64), np.frombuffer(many, np.uint64)
                overlap = np.count_nonzero(many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few)
                linked.append(100 * overlap >= THRESHOLD * (len(few) + len(many) - overlap))
            yield batch.loc[linked, ["src", "dst"]]

    few = sets.select(F.col("set_id").alias("src"), F.col("hashes").alias("few"))
    many = sets.select(F.col("set_id").alias("dst"), F.col("hashes").alias("many"))
    return pairs.join(few, "src").join(many, "dst").select("src", "dst", "few", "many").mapInPandas(
        compare, "src long, dst long")


#: Candidate groups of more blocks than this are broken up.
MOST_BLOCKS = 8


def broken_up(groups: DataFrame, postings: DataFrame, block: int) -> DataFrame:
    """``groups`` (``node``, ``root``) with the sets of large groups grouped by each hash that they share.

    ``postings`` has ``set_id`` and ``hash`` for every shared hash. However large a group was, a set is then
    compared only with those that share one of its hashes, and with a bounded number of others: rare hashes
    are put together until they fill a block. Smaller groups stay, as their sets need to be sent only once.
    """
    sizes = groups.groupBy("root").agg(F.count("*").alias("sets"))
    sized = groups.join(sizes, "root")
    is_large = F.col("sets") > MOST_BLOCKS * block
    large = sized.where(is_large).select(F.col("node").alias("set_id"))
    if large.isEmpty():
        return groups
    chained = staged(postings.join(large, "set_id").select("set_id", "hash"), "large-groups")
    cells = 2 * chained.count() // block + 1
    cell = F.xxhash64(F.pmod(F.xxhash64("hash"), F.lit(cells)))
    spread = chained.groupBy("hash").agg(F.count("*").alias("sets")).select(
        "hash", F.when(F.col("sets") > block, F.col("hash")).otherwise(cell).alias("root"))
    by_hash = chained.join(spread, "hash").select(F.col("set_id").alias("node"), "root").distinct()
    return sized.where(~is_large).select("node", "root").unionAll(by_hash)


def near_duplicates(docs: DataFrame, block: int = 4096) -> DataFrame:
    """Components of linked texts for ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the component, one row
    for each input row. Texts without words have no shingles and are alone, as null texts are. A null
    ``doc_id`` takes part, and names its component only if no other id is in it.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), _signed(i)) for _, s, i in _set_ids(batch)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array, "text_key": batch["text_key"],
                                "n_shingles": [n for n, _ in found], "set_id": [i for _, i in found]})

    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    rows = staged(keyed.mapInPandas(measure, "doc_id long, text_key long, n_shingles long, set_id long"), "shingle-classes")
    known = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("known")
    classes = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct(known, "text_key")).alias("one"))  # the text that stands for the class

    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // 10000)
    likely, common = shared_counts(docs, buckets)
    common = share(spark, common)
    chosen = classes.join(likely, "set_id").select("one.*")

    def prefix(found: np.ndarray) -> np.ndarray:
        """Linked sets share one of these: the first hashes of a set in an order that all sets follow."""
        bucket, rest = bucketed(found, buckets)
        tokens, known = bucket << np.uint64(40) | rest, common.value
        late = known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens if len(known) else tokens < 0
        return np.concatenate([found[~late], found[late]])[:len(found) - least_overlap(len(found)) + 1].view(np.int64)

    def collect_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in text_slices(batch):
                found = [(_signed(i), s.tobytes(), prefix(s)) for _, s, i in _set_ids(some)]
                yield pd.DataFrame(found, columns=["set_id", "hashes", "prefix"])

    sets = staged(keyed.select(known, "text_key", "text").join(chosen, ["known", "text_key"]).mapInPandas(
        collect_sets, "set_id long, hashes binary, prefix array<long>"), "shingle-sets")
    postings = sets.select("set_id", F.octet_length("hashes").alias("size"), F.explode("prefix").alias("hash"))
    hubs = postings.groupBy("hash").agg(F.min("set_id").alias("hub"), F.count("*").alias("holders")).where("holders > 1")
    shared, has_few = staged(postings.join(hubs, "hash"), "shared-prefixes"), F.col("holders") <= block // FEW
    pairs = linked_pairs(sets, shared.where(has_few))
    shared = shared.where(~has_few)
    groups = component_roots(shared.select(F.col("set_id").alias("src"), F.col("hub").alias("dst")))
    groups = broken_up(groups, shared, block)
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = groups.join(blocks, "root").withColumn("own", F.pmod(F.hash("node"), F.col("blocks")))
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    other = F.when(F.col("blocks") == 1, other).otherwise(F.filter(other, lambda b: b != F.col("own")))
    placed = placed.withColumn("other", F.explode(other)).select(
        F.col("node").alias("set_id"), "root", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("set_id")
        ids = part["set_id"].to_numpy()
        label = components([np.frombuffer(h, np.uint64) for h in part["hashes"]])
        linked = label != np.arange(len(ids))
        return pd.DataFrame({"src": ids[linked], "dst": ids[label[linked]]})

    links = (sets.select("set_id", "hashes").join(placed, "set_id").groupBy("root", "a", "b")
             .applyInPandas(search, "src long, dst long"))
    named = classes.join(component_roots(links.unionAll(pairs)).withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("set_id", "component_id")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (rows.where("n_shingles > 0").join(named, "set_id")
            .select("doc_id", "n_shingles", "component_id").unionAll(alone))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents at five words and a similarity of 0.75."""
    return near_duplicates(documents(spark, data_dir))
