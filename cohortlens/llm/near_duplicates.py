"""Near-duplicate classes of documents by ProbMinHash, banding and verification.

A text is a weighted set of five-word shingles; a shingle seen c times weighs
1 + ln(c).  Each shingle sends a Poisson process of arrivals, at a rate equal to
its weight, to random slots of the signature, and a slot keeps the shingle that
arrived first.  Two signatures agree in a slot with the probability Jaccard
similarity of the two texts.  A shingle stops once its next arrival comes after
every slot's first, so long texts cost about one arrival per shingle.

Texts that agree in a whole band of slots go on to verification.  A text that
repeats shingles has a second signature in which each weighs 1, since links do
not count repeats: it meets near copies that repeat other shingles, or none.
A link is a pair whose shingle sets have a Jaccard similarity of at least 0.8,
and a class is what links connect.  Equal texts are reduced to one beforehand.

Very many texts can share a band because they quote one passage, so pairs are
not made from bands.  Two sets that are similar enough must share one of their
rarest shingles; how many of these to look at follows from the two sizes.  Each
text is first compared with the most typical text among those that share a rare
shingle, which joins large groups of copies at about one pair a copy.  Turns
with a few other texts join most of the rest.  At last all pairs of different
classes that share a rare shingle are compared, so no link between classes is
lost and no class is expanded into all its pairs.  Of rare shingles that the
same texts share, one stands for all.  Short marks of the sets rule
out most of these pairs, and never a link, before any sets are read.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.storage import remove_stored, stored
from cohortlens.llm.text_blocks import WordTable, map_texts, starts_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 20, 4

#: Texts that all others sharing a key with them are compared with, in one turn.
PIVOTS = 8
#: Set sizes are cut into cells this wide on a log scale.
SIZE_CELL = 0.03
#: 64-bit words in the mark of a shingle set.
MARK_WORDS = 16

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, one for each input value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: list[str]) -> tuple[np.ndarray]:
    return (np.fromiter((xxhash.xxh3_64_intdigest(word) for word in words), np.uint64, len(words)),)


def shingle_sets(words: np.ndarray, counts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple:
    """Distinct shingles of each text: text number, 64-bit hash and how often it occurs.

    A text with fewer than ``size`` words is one shingle; one without words has none.
    """
    padded = np.append(words, np.zeros(size, np.uint64))
    hashes = np.zeros(len(words), np.uint64)
    position = np.arange(len(words)) - np.repeat(starts_of(counts), counts)
    left = np.repeat(counts, counts) - position
    for k in range(size):
        factor = np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
        hashes += np.where(left > k, padded[k : k + len(words)], 0).astype(np.uint64) * factor
    whole = (left >= size) | (position == 0)
    text = np.repeat(np.arange(len(counts)), counts)[whole]
    hashes = mixed(hashes[whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(first)
    return text[at], hashes[at], np.diff(at, append=len(text))


def signatures(text: np.ndarray, ids: np.ndarray, weights: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures, a row per text; a text without elements gets a row of zeros."""
    first = np.full(n_texts * slots, np.inf)
    chosen = np.zeros(n_texts * slots, np.uint64)
    time, stream = np.zeros(len(ids)), ids.copy()
    while len(ids):
        stream = stream + _GOLDEN
        draw = mixed(stream)
        time = time - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weights
        slot = text * slots + (mixed(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        chosen[slot[won]] = ids[won]
        live = time < first.reshape(n_texts, slots).max(1)[text]
        text, ids, weights, time, stream = text[live], ids[live], weights[live], time[live], stream[live]
    return chosen.reshape(n_texts, slots)


def band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    """A key for each band of each signature."""
    keys = np.zeros((len(found), bands), np.uint64)
    for k in range(found.shape[1] // bands):
        keys = mixed(keys + found[:, k :: found.shape[1] // bands] + _GOLDEN)
    return mixed(keys + np.arange(bands, dtype=np.uint64))


def _list(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values))


def sketches(docs: DataFrame, bands: int = BANDS, band_slots: int = BAND_SLOTS) -> DataFrame:
    """Per document a hash of its word sequence and a key for each band of its signatures."""

    def run(block: pa.RecordBatch) -> dict:
        texts = [(text or "").lower().split() for text in block.column(1).to_pylist()]
        rows, counts = table.look_up(texts)
        text, shingles, repeats = shingle_sets(table.columns[0][rows], counts)
        slots = bands * band_slots
        keys = np.zeros((len(texts), 2 * bands), np.uint64)
        keys[:, :bands] = band_keys(signatures(text, shingles, 1 + np.log(repeats), len(texts), slots), bands)
        repeating = np.bincount(text[repeats > 1], minlength=len(texts)) > 0
        own, number = repeating[text], np.cumsum(repeating) - 1
        even = signatures(number[text[own]], shingles[own], np.ones(own.sum()), int(repeating.sum()), slots)
        keys[repeating, bands:] = band_keys(even, bands)
        filled = np.repeat(np.stack([counts > 0, repeating], 1), bands, 1)
        return {
            "words_hash": pa.array([xxhash.xxh3_128_digest(" ".join(words)) for words in texts], pa.binary()),
            "bands": _list(keys[filled].view(np.int64), filled.sum(1)),
        }

    table = WordTable(hash_words)
    return map_texts(docs, run, "words_hash binary, bands array<bigint>")


def shingles_of(docs: DataFrame) -> DataFrame:
    """Per document its distinct shingles as 64-bit hashes."""

    def run(block: pa.RecordBatch) -> dict:
        texts = [(text or "").lower().split() for text in block.column(1).to_pylist()]
        rows, counts = table.look_up(texts)
        text, shingles, _ = shingle_sets(table.columns[0][rows], counts)
        return {"shingles": _list(shingles.view(np.int64), np.bincount(text, minlength=len(texts)))}

    table = WordTable(hash_words)
    return map_texts(docs, run, "shingles array<bigint>")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are at least ``similarity`` alike."""
    size = sets.select("doc_id", F.size("shingles").alias("n"))
    a, b = (size.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    possible = pairs.join(a, "a").join(b, "b").where(
        F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")
    )
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        possible.join(a, "a")
        .join(b, "b")
        .where(shared >= similarity * (F.col("n_a") + F.col("n_b") - shared))
        .select("a", "b")
    )


def shared_shingles(sets: DataFrame) -> DataFrame:
    """Per document its set size n, its shingles that other documents have too, rarest first, and how typical it is.

    A text is typical if many of its shingles are frequent.  Texts that share nothing are left out.
    """
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = stored(rows.groupBy("shingle").count().where("count > 1"), "shingle-counts")
    ranked = rows.join(counts, "shingle").groupBy("doc_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("ranked"),
        (F.sum(F.log("count")) / F.col("n")).alias("typical"),
    )
    texts = stored(ranked.select("doc_id", "n", "typical", F.col("ranked.shingle").alias("shared")), "shared-shingles")
    remove_stored(counts)
    return texts


def rarest(needed: Column) -> Column:
    """The shared shingles among as many rarest ones as a text must look at to share ``needed`` with another.

    Shingles that no other text has are the rarest of all and use up places.
    """
    places = F.size("shared") - needed + 1
    return F.slice("shared", F.lit(1), F.greatest(places, F.lit(0)).cast("int"))


def near_hubs(texts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links of each text to the most typical one of those that share a rare shingle with it."""
    needed = F.ceil(similarity * F.col("n") - 1e-6)
    rows = stored(texts.select("doc_id", "typical", F.explode(rarest(needed)).alias("key")), "rare-shingles")
    hubs = rows.groupBy("key").agg(F.max_by("doc_id", F.struct("typical", "doc_id")).alias("hub"))
    a, b = F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")
    pairs = rows.join(hubs, "key").where("doc_id <> hub").select(a, b).distinct()
    links = stored(verified(pairs, sets, similarity), "similar")
    remove_stored(rows)
    return links


def size_keys(texts: DataFrame, similarity: float) -> DataFrame:
    """doc_id and keys such that any two texts at least ``similarity`` alike have one in common.

    A key is a rare shingle with the size cells of both texts.  The closer the
    sizes, the more shingles must be shared and the fewer rare ones matter.
    """

    def cell(size: Column, slack: float = 0) -> Column:
        return F.floor(F.log(size) / SIZE_CELL + slack)

    n = F.col("n")
    cells = F.sequence(cell(similarity * n, -1e-6), cell(n / similarity, 1e-6))
    other = F.greatest(F.exp(F.col("cell") * SIZE_CELL), similarity * n)
    needed = F.ceil(similarity / (1 + similarity) * (n + other) - 1e-6)
    rows = texts.select("doc_id", "n", "shared", F.explode(cells).alias("cell"))
    rows = rows.select("doc_id", "cell", cell(n).alias("own"), F.explode(rarest(needed)).alias("shingle"))
    return rows.select("doc_id", F.xxhash64("shingle", F.least("cell", "own"), F.greatest("cell", "own")).alias("key"))


def different_groups(keys: DataFrame) -> DataFrame:
    """Of all keys (doc_id, key) that the same texts share, only one; keys that a single text has are left out.

    Texts that quote one passage share a key for each of its shingles, and
    would otherwise meet once for every one of them.
    """
    group = [F.sum(F.hash(F.lit(i), "doc_id")).alias(f"texts_{i}") for i in range(4)]
    groups = keys.groupBy("key").agg(F.count(F.lit(1)).alias("texts"), *group).where("texts > 1")
    chosen = groups.groupBy(*[c for c in groups.columns if c != "key"]).agg(F.min("key").alias("key"))
    return keys.join(chosen.select("key"), "key", "left_semi")


def pivot_pairs(members: DataFrame, pivots: int, turn: int) -> DataFrame:
    """Each text with up to ``pivots`` texts of other classes that share a key with it.

    Pivots are the texts that come first by a hash, which differs for each
    ``turn``.  A key with no more texts than that has all its pairs.
    """
    order = Window.partitionBy("key").orderBy(F.xxhash64(F.lit(turn), "pivot"), "pivot")
    chosen = members.select("key", F.col("doc_id").alias("pivot"), F.col("root").alias("pivot_root"))
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots).drop("place")
    pairs = members.join(chosen, "key").where("root <> pivot_root")
    return pairs.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()


def set_marks(sets: DataFrame) -> DataFrame:
    """Per document its set size n and a mark: bits that tell if an odd number of its shingles fall on them.

    A shingle that only one of two sets has changes one bit, so the marks
    differ in no more bits than the sets differ in shingles.
    """
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    word, bit = F.shiftright("shingle", 6).bitwiseAND(MARK_WORDS - 1), F.expr("shiftleft(1L, CAST(shingle & 63 AS INT))")
    marks = [F.bit_xor(F.when(word == i, bit).otherwise(0)).alias(f"mark_{i}") for i in range(MARK_WORDS)]
    return rows.groupBy("doc_id", "n").agg(*marks)


def possible_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts of different classes that share a key, but those whose marks show that they are no link."""
    marks = set_marks(sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
    rows = stored(members.join(marks, "doc_id"), "marked")
    a, b = (rows.select("key", *[F.col(c).alias(f"{c}_{x}") for c in rows.columns if c != "key"]) for x in "ab")
    differing = sum(F.bit_count(F.col(f"mark_{i}_a").bitwiseXOR(F.col(f"mark_{i}_b"))) for i in range(MARK_WORDS))
    allowed = (1 - similarity) / (1 + similarity) * (F.col("n_a") + F.col("n_b")) + 1e-6
    pairs = a.join(b, "key").where((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("root_a") != F.col("root_b")) & (differing <= allowed))
    found = stored(pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct(), "possible")
    remove_stored(rows)
    return found


def linked_by_pivots(keys: DataFrame, links: DataFrame, sets: DataFrame, similarity: float, pivots: int | None) -> DataFrame:
    """The root of every text that has links, after comparing texts of different classes that share a key.

    Turns with other pivots go on, with linked classes joined in between, until
    one of them finds no link.  So a group of copies takes about as many
    comparisons as it has texts, not pairs.  All pairs that are then still of
    different classes are compared in a last turn; None goes there at once.
    """
    turn, tables, last = 0, [], pivots is None
    while True:
        joined = components(links).withColumnRenamed("id", "doc_id")
        placed = keys.join(joined, "doc_id", "left").select("key", "doc_id", F.coalesce("root", "doc_id").alias("root"))
        placed = stored(placed, "placed")
        open_keys = placed.groupBy("key").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("texts")
        )
        open_keys = open_keys.where((F.col("low") < F.col("high")) & (F.col("texts") > (pivots if turn else 0)))
        members = stored(placed.join(open_keys.select("key"), "key"), "members")
        if not last:
            tables.append(stored(verified(pivot_pairs(members, pivots, turn), sets, similarity), "similar"))
            last = tables[-1].isEmpty()
        if last:
            possible = possible_pairs(members, sets, similarity)
            tables.append(stored(verified(possible, sets, similarity), "similar"))
            remove_stored(possible)
        remove_stored(placed, members)
        found = tables[-1]
        if not found.isEmpty():
            remove_stored(joined)
            links, turn = links.union(found), turn + 1
            if last:
                joined = components(links).withColumnRenamed("id", "doc_id")
        if last:
            remove_stored(*tables)
            return joined


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, pivots: int | None = PIVOTS) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class) and kept.

    ``kept`` marks the one document of each class that stays, the one that gives
    the class its id.  ``pivots`` is what a text is compared with per turn and
    shared shingle before all pairs left are; it changes the time, not the
    classes.  Texts equal but for case and white space are always in one
    class, those without words too; null counts as empty.  Every column but
    doc_id and text is ignored.
    """
    found = stored(sketches(docs.where(F.col("doc_id").isNotNull())), "sketches")
    texts = stored(found.groupBy("words_hash").agg(F.min("doc_id").alias("text_id")), "texts")
    keys = (
        found.select("doc_id", "bands")
        .join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode(F.array_distinct("bands")).alias("key"))
    )
    keys = stored(keys, "bands")
    shared = stored(keys.groupBy("key").count().where("count > 1").select("key"), "shared-bands")
    candidates = keys.join(shared, "key").select("doc_id").distinct()
    sets = stored(shingles_of(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")), "shingles")
    remove_stored(keys, shared)

    texts_left = shared_shingles(sets)
    near_hub = near_hubs(texts_left, sets, similarity)
    every_key = stored(size_keys(texts_left, similarity), "size-keys")
    keys = stored(different_groups(every_key), "group-keys")
    remove_stored(every_key)
    groups = linked_by_pivots(keys, near_hub, sets, similarity, pivots).withColumnRenamed("doc_id", "id")
    remove_stored(texts_left, keys, sets, near_hub)
    smallest = groups.groupBy("root").agg(F.min("id").alias("first"))
    classes = stored(groups.join(smallest, "root").select("id", F.col("first").alias("root")), "classes")

    class_of = F.coalesce("root", "text_id")
    text_classes = stored(
        texts.join(classes.withColumnRenamed("id", "text_id"), "text_id", "left").select(
            "words_hash", class_of.alias("class_id")
        ),
        "text-classes",
    )
    remove_stored(texts, groups, classes)
    return found.select("doc_id", "words_hash").join(text_classes, "words_hash").select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, with all its columns."""
    kept = near_duplicate_classes(docs).where("kept").select(F.col("doc_id").alias("__kept_id"))
    return docs.join(kept, F.col("doc_id") == F.col("__kept_id"), "left_semi")
