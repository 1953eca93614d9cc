"""Near-duplicate documents: a Jaccard join over word shingles with vertical partitioning.

All shingles of the corpus have one global order, which is cut into fragments.  Every fragment
is worked on by itself: which of its shingles occur in more than one distinct text, and how
many of them two texts share.  Partial counts are then summed, per text or per pair.

1. Documents with equal shingle sets form classes; only classes are compared.
2. Fragment by fragment, shingles that one class alone holds are dropped.  A class keeps a
   chance of a partner only if its other shingles still make up the required share of its set.
   Most of the corpus ends here.
3. The rest is ordered by frequency, rarest shingle first.  Two similar sets must then share
   one of their first shingles (the prefix), so only these lead to pairs.
4. Pairs that would only repeat a known connection are not made.  First each class is compared
   with a few representatives, then only classes of different components meet.  Those whose
   partial counts against a third class rule out enough overlap are left out, too.
5. For each pair the overlaps within the fragments are counted separately and summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_corpus, stored
from kestrel.llm.components import smallest_reachable
from kestrel.llm.hashing import mixed, shingle_sets

#: Shingles in one fragment of the first pass (8 bytes each).
FRAGMENT_SHINGLES = 2_000_000
#: Texts that one task hashes together.
CHUNK_BYTES, CHUNK_ROWS = 8 << 20, 2048
#: Fragments of the frequency order in which pairs are counted.
PAIR_FRAGMENTS = 4
#: Representatives that every class is compared with before classes meet by prefix.
SKETCHES = 6
#: Fragments of a class's profile; more of them bound the overlap of two classes more closely.
PROFILE_FRAGMENTS = 16
#: Lengths of one band differ by this factor at most.
LENGTH_STEP = 1.08


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            part = batch.slice(at, CHUNK_ROWS)
            size = part.column(part.num_columns - 1).nbytes
            rows = max(1, int(part.num_rows * min(1, CHUNK_BYTES / max(size, 1))))
            yield part.slice(0, rows)
            at += rows


def _class_of(s: np.ndarray) -> int:
    """A key that stands for the whole set."""
    if not len(s):
        return 0
    total = np.array([mixed(s).sum(dtype=np.uint64) + np.uint64(len(s))], np.uint64)
    return int(mixed(total).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        sets = shingle_sets(chunk.column(1), n)
        yield pa.RecordBatch.from_arrays(
            [chunk.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_class_of(s) for s in sets], pa.int64())],
            ["id", "n", "class"])


def _fragments(batches: Iterator[pa.RecordBatch], n: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Per chunk and fragment the shingles of each class.

    A shingle that several classes of the chunk hold is known to be shared: it goes to its
    fragment once, without a class, and its holders follow under a part number of their own.
    So a very frequent shingle never brings all its holders into one fragment.  The number
    depends on all classes of the chunk, as many chunks may begin with copies of one text.
    """
    for chunk in _chunks(batches):
        sets = {}
        for s in shingle_sets(chunk.column(0), n):
            if len(s):
                sets.setdefault(_class_of(s), s)
        if not sets:
            continue
        owners = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])
        sizes = np.repeat([len(s) for s in sets.values()], [len(s) for s in sets.values()]).astype(np.int32)
        items = np.concatenate(list(sets.values()))
        order = np.argsort(items)
        twin = items[order][1:] == items[order][:-1]
        many = np.zeros(len(items), bool)
        many[order[1:][twin]] = many[order[:-1][twin]] = True
        known = np.unique(items[many])
        spread = -1 - int(mixed(np.fromiter(sets, np.int64).view(np.uint64)).sum(dtype=np.uint64) % np.uint64(parts))
        part = ((items >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
        part[many] = spread
        owners = np.r_[owners, np.zeros(len(known), np.int64)]
        sizes = np.r_[sizes, np.zeros(len(known), np.int32)]
        part = np.r_[part, ((known >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)]
        items = np.r_[items, known]
        order = np.argsort(part, kind="stable")
        part, owners, sizes, items = part[order], owners[order], sizes[order], items[order]
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
        rows = {"part": [], "heads": [], "items": []}
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            first = np.flatnonzero(np.r_[True, owners[a + 1 : b] != owners[a : b - 1]])
            head = np.stack([owners[a:b][first], sizes[a:b][first], np.diff(np.r_[first, b - a])]).astype(np.int64)
            rows["part"].append(int(part[a]))
            rows["heads"].append(head.tobytes())
            rows["items"].append(items[a:b].tobytes())
        yield pa.RecordBatch.from_pydict(rows, pa.schema([("part", pa.int32()), ("heads", pa.binary()), ("items", pa.binary())]))


def _shared(rows: pa.Table) -> pa.Table:
    """The shingles of one fragment that more than one class holds, for each class."""
    heads = [np.frombuffer(h, np.int64).reshape(3, -1) for h in rows.column("heads").to_pylist()]
    heads = np.concatenate(heads, axis=1)
    items = np.concatenate([np.frombuffer(i, np.uint64) for i in rows.column("items").to_pylist()])
    owner, size = np.repeat(heads[0], heads[2]), np.repeat(heads[1], heads[2])
    if rows.column("part")[0].as_py() >= 0:
        order = np.lexsort((owner, items))
        items, owner, size = items[order], owner[order], size[order]
        same = np.r_[False, items[1:] == items[:-1]]
        fresh = ~(same & np.r_[False, owner[1:] == owner[:-1]])  # copies in other chunks repeat a class
        items, owner, size = items[fresh], owner[fresh], size[fresh]
        same = np.r_[False, items[1:] == items[:-1]]
        keep = (same | np.r_[same[1:], False]) & (size > 0)
        items, owner, size = items[keep], owner[keep], size[keep]
    return pa.table({"class": owner, "n": size.astype(np.int64), "item": items.view(np.int64)})


def _needed(n: Column, share: int) -> Column:
    """Common shingles that a set of ``n`` needs with any partner."""
    return F.ceil(n * share / 100).cast("long")


def _between(ranks: str, low: int, high: int) -> Column:
    return F.filter(ranks, lambda r: (r > low) & (r <= high))


def _least_hash(ranks: str, seed: int) -> Column:
    return F.array_min(F.transform(ranks, lambda r: F.xxhash64(r, F.lit(seed))))


def _overlapping(pairs: DataFrame, segments: DataFrame, share: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar enough: overlaps by fragment, summed."""
    left = segments.select(F.col("class").alias("a"), "fragment", F.col("n").alias("na"), F.col("items").alias("ia"))
    right = segments.select(F.col("class").alias("b"), "fragment", F.col("n").alias("nb"), F.col("items").alias("ib"))
    partial_counts = (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .select("a", "b", "na", "nb", F.size(F.array_intersect("ia", "ib")).alias("common"))
    )
    summed = partial_counts.groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common"))
    return summed.where(100 * F.col("common") >= share * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profiles = []
        for own, typical in zip(batch.column("ranks"), batch.column("typical"), strict=True):
            own, typical = own.values.to_numpy(), typical.values.to_numpy()
            found = typical[np.minimum(np.searchsorted(typical, own), len(typical) - 1)] == own
            profiles.append(np.bincount((own % PROFILE_FRAGMENTS) * 2 + found, minlength=2 * PROFILE_FRAGMENTS).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("class"), batch.column("main"), pa.array(profiles, pa.list_(pa.int32()))], names=["class", "main", "profile"])


def _profiles(wanted: DataFrame, placed: DataFrame) -> DataFrame:
    """For each ``class`` and component (``main``) how many of the class's shingles the
    component's most typical class has, and has not, in each fragment."""
    typical = placed.groupBy(F.col("label").alias("main")).agg(
        F.max_by("class", F.struct(F.col("size") / F.col("n"), F.col("class"))).alias("class"))
    typical = typical.join(wanted.select("main").distinct(), "main")
    typical = stored(typical.join(placed, "class").select("main", F.col("ranks").alias("typical")), "typical-classes")
    both = wanted.join(placed.select("class", "ranks"), "class").join(typical, "main").select("class", "main", "ranks", "typical")
    return stored(both.mapInArrow(_profile_rows, "class long, main long, profile array<int>"), "profiles")


def _length_band(n: Column) -> Column:
    return F.floor(F.ln(n) / math.log(LENGTH_STEP)).cast("int")


def _meetings(posts: DataFrame, share: int) -> DataFrame:
    """Prefix entries of classes of different components that meet in a shingle, side ``a`` with
    side ``b``, if ``b`` is of a length that ``a`` can be similar to from that shingle on.

    What ``a`` has behind the shingle says how long a partner may be.  That is part of the join,
    so texts that share a form but differ in the rest never meet, however many there are.
    """
    sides = [posts.select("rank", "main", *[F.col(c).alias(c + s) for c in ("class", "n", "size", "at", "label", "profile")]) for s in "ab"]
    longest = F.least((F.col("sizea") - F.col("ata")) * (100 + share) / share - F.col("na"), F.col("na") * 100 / share)
    longest = F.floor(longest + 1e-6)  # a whole number may have come out slightly smaller
    shortest = _needed(F.col("na"), share)
    outside = sides[0].where((F.col("labela") != F.col("main")) & (longest >= shortest)).drop("main")
    outside = outside.withColumn("band", F.explode(F.sequence(_length_band(shortest), _length_band(longest))))
    return outside.join(sides[1].withColumn("band", _length_band(F.col("nb"))), ["rank", "band"])


def _possible_pairs(posts: DataFrame, share: int) -> DataFrame:
    """Pairs of classes (``a`` < ``b``) of different components that meet in a prefix shingle
    and may be similar enough.

    Two bounds on what a pair has in common keep the others out, and no similar pair with them.
    A pair's first common shingle has all the others behind it in both sets.  And the two share
    at most the smaller of their counts in every part of their profiles, added up; so members of
    a large group are not compared with all the texts that only resemble it.
    """
    needed = share * (F.col("na") + F.col("nb"))
    behind = F.least(F.col("sizea") - F.col("ata"), F.col("sizeb") - F.col("atb"))
    shared = F.aggregate(F.zip_with("profilea", "profileb", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    once = (F.col("labelb") == F.col("main")) | (F.col("classa") < F.col("classb"))
    meet = (F.col("labela") != F.col("labelb")) & once & ((100 + share) * behind >= needed) & ((100 + share) * shared >= needed)
    return _meetings(posts, share).where(meet).select(
        F.least("classa", "classb").alias("a"), F.greatest("classa", "classb").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, share: int = 75) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of
    ``share`` percent or more; ``component_id`` is the smallest id reachable over links.

    Words are divided by white space, A-Z in lower case.  A text with fewer words than a
    shingle is one shingle; a null text, or one without words, has none and links with nothing.
    Equal texts are always linked, however many there are.  Rows with a null id keep it and
    take their group's id from the others.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(partial(_sets, n=words), f"id {docs.schema[id_col].dataType.simpleString()}, n long, class long"), "shingle-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    parts = 1 + int(total) // FRAGMENT_SHINGLES
    shared = (
        texts.select("text").mapInArrow(partial(_fragments, n=words, parts=parts), "part int, heads binary, items binary")
        .groupBy("part").applyInArrow(_shared, "class long, n long, item long")
    )
    # a class with copies in many chunks has its shingles from each; sets drop the repeats before they are shuffled
    alive = stored(
        shared.groupBy("class", "n").agg(F.collect_set("item").alias("items"))
        .where(F.size("items") >= _needed(F.col("n"), share)), "shared-shingles")

    # the order by frequency among the classes that are left; each rank is (frequency, shingle)
    single = alive.select("class", "n", F.explode("items").alias("item"))
    frequency = stored(single.groupBy("item").agg(F.count("*").alias("df")).where("df > 1"), "frequencies")
    band = F.least(F.floor(F.log2("df") * 4), F.lit(127)).cast("long")
    ranked = stored(
        single.join(frequency, "item")
        .select("class", "n", band.alias("band"), "item")
        .select("class", "n", (F.shiftleft("band", 56).bitwiseOR(F.shiftrightunsigned("item", 8))).alias("rank"))
        .groupBy("class", "n").agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        .where(F.size("ranks") >= _needed(F.col("n"), share)), "ranked-shingles")
    cuts = ranked.select(F.explode("ranks").alias("r")).agg(
        F.percentile_approx("r", [i / PAIR_FRAGMENTS for i in range(1, PAIR_FRAGMENTS)], 1000)).first()[0]
    edges = spark.createDataFrame([], "a long, b long")
    if cuts:
        bounds = [-(1 << 63), *cuts, (1 << 63) - 1]
        segments = stored(ranked.select("class", "n", F.posexplode(F.array(*[
            _between("ranks", a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)
        ])).alias("fragment", "items")), "segments")

        # compare every class with the most typical one (fewest shingles of its own) among those that share
        # its smallest shingle, under each of a few hash orders
        sketch = F.array(*[_least_hash("ranks", k) for k in range(SKETCHES)])
        sketches = stored(ranked.select(
            "class", (F.size("ranks") / F.col("n")).alias("typical"), F.posexplode(sketch).alias("k", "least")), "sketches")
        heads = sketches.groupBy("k", "least").agg(F.max_by("class", F.struct("typical", "class")).alias("a"))
        pairs = sketches.join(stored(heads, "heads"), ["k", "least"]).select("a", F.col("class").alias("b")).where("a <> b").distinct()
        edges = stored(_overlapping(pairs, segments, share), "sketch-links")
        labels = stored(smallest_reachable(edges), "sketch-components")

        # classes of different components that share a prefix shingle
        placed = stored(
            ranked.join(labels.withColumnRenamed("node", "class"), "class", "left")
            .select("class", "n", "ranks", F.size("ranks").alias("size"), F.coalesce("label", "class").alias("label")), "placed")
        prefix = F.slice("ranks", 1, (F.col("size") - _needed(F.col("n"), share) + 1).cast("int"))
        posts = stored(placed.select("class", "n", "size", "label", F.posexplode(prefix).alias("at", "rank")), "prefixes")
        common = posts.groupBy("rank", "label").agg(F.count("*").alias("c")).groupBy("rank").agg(
            F.max_by("label", F.struct("c", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1").select("rank", "main")
        posts = stored(posts.join(stored(common, "mixed-shingles"), "rank"), "mixed-prefixes")
        posts = posts.join(_profiles(posts.select("class", "main").distinct(), placed), ["class", "main"])
        pairs = _possible_pairs(posts, share)
        edges = edges.union(stored(_overlapping(stored(pairs, "prefix-pairs"), segments, share), "prefix-links"))

    # classes take part with their smallest id; an empty set is no class
    first = sets.where("n > 0").groupBy("class").agg(F.min("id").alias("first"))
    labels = smallest_reachable(edges).withColumnRenamed("node", "class")
    named = first.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    groups = stored(named.groupBy("label").agg(F.min("first").alias("component_id")), "groups")
    classes = stored(named.join(groups, "label").select("class", "component_id"), "classes")
    out = sets.join(classes, "class", "left")
    return out.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; of repeated rows with
    one id, all stay or go together.  Rows with a null id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(stored(gone, "near-duplicates"), id_col, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Set size and near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus(spark, base, "documents", "doc_id", "text"))
