"""Group documents whose sets of word shingles are nearly equal.

Every set gets a signature of MinHash values, of which one byte each is kept.
The signature's first part is cut into chunks. If two signatures differ in
fewer places than there are chunks times (allowed errors + 1), at least one
chunk differs in no more than the allowed errors, so the documents meet under
one of the keys that leave out every choice of that many places of a chunk.
That finds all pairs up to that signature distance; sets that reach the
similarity threshold exceed it about twice in a million cases.

Copies are merged before the search. In a group of near copies not all pairs
are made: first each set is compared with the one that leads most of its keys,
and what this links is one component. A key is led by the set whose keys are
shared most, since copies edited in different places are closer to the middle
of their group than to each other. Then only sets of different components
that still meet under a key are compared, component with component, in blocks
of bounded size. All links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from quantlake.llm.components import components
from quantlake.llm.tables import materialised, read_table, utf8
from quantlake.llm.text import CHUNKS, hashed_texts, mix, shingles
from quantlake.operators.joins import anti_join_small, broadcast_if_small

#: Values of a signature, of one byte each.
VALUES = 256
#: Chunks of the part that is searched, places in a chunk, and places of it that may differ.
SEARCHED_CHUNKS, CHUNK_PLACES = 10, 5
#: Two sets are compared in full when their signatures suggest this much less than the threshold:
#: four standard errors of the estimate.
MARGIN = 0.1
#: Signatures, and shingles, that one task compares at once with as many others.
BLOCK_SIGNATURES, BLOCK_SHINGLES = 2_000, 300_000

_SALTS = np.random.default_rng(20240229).integers(0, 2**32, (2, VALUES), dtype=np.uint64).astype(np.uint32)
_SALTS[0] |= 1


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low byte of the smallest value of each hash function over a set of shingle hashes."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        values = short[start : start + 1024] * _SALTS[0][:, None]
        values += _SALTS[1][:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return (least ^ (least >> 13)).astype(np.uint8)


def search_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (a row of bytes) its keys: every chunk with each one place left out."""
    parts = signatures[:, : SEARCHED_CHUNKS * CHUNK_PLACES].reshape(len(signatures), SEARCHED_CHUNKS, CHUNK_PLACES).astype(np.uint64)
    keys = []
    for omitted in range(CHUNK_PLACES):
        key = np.arange(SEARCHED_CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_PLACES) + np.uint64(omitted)
        key = np.broadcast_to(key, parts.shape[:2])
        for place in range(CHUNK_PLACES):
            if place != omitted:
                key = key << np.uint64(8) | parts[:, :, place]
        keys.append(key)
    return mix(np.concatenate(keys, axis=1)).view(np.int64)


_SKETCH = "doc_id long, n_shingles long, s1 long, s2 long, signature binary, keys array<long>"


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document its number of distinct shingles, two hashes of the set, its signature and keys."""

    def sketch(batches):
        for batch in batches:
            rows, signatures = [], []
            for part in hashed_texts(batch["text"], CHUNKS):
                for words in part:
                    own = np.unique(shingles(words, shingle_words))
                    both = own.sum(dtype=np.uint64), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                    rows.append((len(own), *np.array(both, np.uint64).view(np.int64).tolist()))
                    signatures.append(signature(own))
            out = pd.DataFrame(rows, columns=["n_shingles", "s1", "s2"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            out["signature"] = [s.tobytes() for s in signatures]
            out["keys"] = list(search_keys(np.array(signatures))) if signatures else []
            yield out

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInPandas(sketch, _SKETCH)


def shingle_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """(id, shingles): the sorted shingle hashes of the documents in ``ids``, as bytes."""

    @F.pandas_udf(T.BinaryType())
    def shingled(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(words, shingle_words)).tobytes()
                          for part in hashed_texts(texts, CHUNKS) for words in part], dtype=object)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), utf8("text").alias("text"))
    return texts.join(broadcast_if_small(ids), "id", "left_semi").dropDuplicates(["id"]).select("id", shingled("text").alias("shingles"))


def groups_of(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key from batches sorted by it, however a key's rows are spread over them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held)
            held = []
        for start, end in zip([0, *cuts], cuts):
            yield pd.concat([*held, batch.iloc[start:end]]) if held else batch.iloc[start:end]
            held = []
        held.append(batch.iloc[cuts[-1] if len(cuts) else 0 :])
    if held:
        yield pd.concat(held)


def _reaches(shared, n_a, n_b, percent: int):
    """Whether intersection / union is at least ``percent`` per cent, in whole numbers."""
    return 100 * shared >= percent * (n_a + n_b - shared)


def _led_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) of every set with the one that leads most of the keys it shares.

    ``rows`` holds id, key and ``n``, the number of sets with that key.
    """
    shared = rows.groupBy("id").agg(F.sum("n").alias("shared"))
    central = F.max_by("id", F.struct("shared", -F.col("id")))
    leaders = rows.join(shared, "id").groupBy("key").agg(central.alias("leader"))
    led = rows.join(leaders, "key").filter("id <> leader").groupBy("id", "leader").count()
    pairs = led.groupBy("id").agg(F.max(F.struct("count", "leader")).alias("most")).select("id", F.col("most.leader").alias("leader"))

    @F.pandas_udf(T.BooleanType())
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            low, high = sorted((len(a), len(b)))
            out.append(100 * low >= percent * high and bool(_reaches(len(np.intersect1d(a, b, True)), len(a), len(b), percent)))
        return pd.Series(out, dtype=bool)

    both = pairs.join(sets, "id").join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("others")), "leader")
    return both.filter(alike("shingles", "others")).select(F.col("id").alias("a"), F.col("leader").alias("b"))


def _close_components(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of components with members that share a key and have signatures close enough.

    ``rows`` holds key, id, component and signature. Keys with many rows are
    cut into blocks, and every two blocks meet in one group.
    """
    mixed = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.filter("low < high").select("key", F.ceil(F.col("n") / BLOCK_SIGNATURES).alias("blocks"))
    open_rows = rows.join(mixed, "key").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    open_rows = open_rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = open_rows.select("key", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("pair"), "component", "signature")
    least = (percent / 100 - MARGIN) * (1 - 1 / 256) + 1 / 256

    def close(batches):
        for group in groups_of(batches, ["key", "pair"]):
            component = group["component"].to_numpy()
            names, sizes = np.unique(component, return_counts=True)
            if len(names) < 2:
                continue
            signatures = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), VALUES)
            found = set()
            for row in np.flatnonzero(component != names[sizes.argmax()]):
                others = np.flatnonzero(component != component[row])
                near = others[(signatures[others] == signatures[row]).mean(axis=1) >= least]
                found.update((min(component[row], c), max(component[row], c)) for c in np.unique(component[near]))
            yield pd.DataFrame(sorted(found), columns=["a", "b"], dtype=np.int64)

    ordered = dealt.repartition("key", "pair").sortWithinPartitions("key", "pair")
    return ordered.mapInPandas(close, "a long, b long").distinct()


def _component_links(pairs: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of components that have two members alike, compared on full sets.

    ``members`` holds id, component and n_shingles. The larger component of a
    pair stays in place, cut into blocks; the members of the smaller ones come
    to all its blocks, in blocks as well.
    """
    size = members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    sized = pairs.join(size.select(F.col("component").alias("a"), F.col("size").alias("size_a")), "a").join(
        size.select(F.col("component").alias("b"), F.col("size").alias("size_b")), "b")
    swap = F.struct("size_a", "a") > F.struct("size_b", "b")
    moves = sized.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("guest"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("host"),
                         F.least("size_a", "size_b").alias("small"), F.greatest("size_a", "size_b").alias("large"))
    hosts = moves.groupBy("host").agg(F.ceil(F.first("large") / BLOCK_SHINGLES).alias("rows"), F.ceil(F.sum("small") / BLOCK_SHINGLES).alias("columns"))
    held = members.select("id", "component").join(sets, "id")

    def block(count):
        return F.pmod(F.xxhash64("id"), count)

    def every(count):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    staying = held.join(hosts, F.col("component") == F.col("host")).select(
        "host", block(F.col("rows")).alias("row"), every("columns").alias("column"), F.lit(True).alias("stays"), F.col("host").alias("guest"), "shingles")
    coming = held.join(moves.join(hosts, "host"), F.col("component") == F.col("guest")).select(
        "host", every("rows").alias("row"), block(F.col("columns")).alias("column"), F.lit(False).alias("stays"), "guest", "shingles")

    def confirm(batches):
        for group in groups_of(batches, ["host", "row", "column"]):
            stays = group["stays"].to_numpy(bool)
            if stays.all() or not stays.any():
                continue
            owned = [np.frombuffer(s, np.uint64) for s in group["shingles"][stays]]
            sizes = np.array([len(s) for s in owned])
            values, owner = np.concatenate(owned), np.repeat(np.arange(len(owned)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            linked = set()
            for guest, content in zip(group["guest"][~stays], group["shingles"][~stays]):
                if guest in linked:
                    continue
                own = np.frombuffer(content, np.uint64)
                low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                counts = high - low
                places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                shared = np.bincount(owner[places], minlength=len(owned))
                if _reaches(shared, len(own), sizes, percent).any():
                    linked.add(guest)
            yield pd.DataFrame({"a": np.array(sorted(linked), np.int64), "b": group["host"].iat[0]})

    together = staying.unionByName(coming).repartition("host", "row", "column").sortWithinPartitions("host", "row", "column")
    return together.mapInPandas(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents are linked when their sets of ``shingle_words``-word shingles
    have at least ``percent`` per cent of their union in common; a component is
    named after its smallest id. Words stand between ASCII white space, letter
    case A-Z aside; with fewer words than a shingle has, all of them are one.
    Texts without words, and rows without an id, are linked with nothing.
    """
    known = materialised(sketches(docs, shingle_words))
    sets_of = known.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("s1", "s2")
    distinct = materialised(sets_of.agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.min_by(F.struct("signature", "keys"), "doc_id").alias("sketch"),
    ).select("s1", "s2", "id", "n_shingles", "sketch.*"))
    rows = distinct.select("id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = materialised(rows.join(shared, "key"))
    sets = materialised(shingle_sets(docs, rows.select("id").distinct(), shingle_words))
    first = materialised(components(_led_links(rows, sets, percent)))
    members = distinct.select("id", "n_shingles", "signature").join(rows.select("id").distinct(), "id", "left_semi").join(first, "id", "left")
    members = materialised(members.withColumn("component", F.coalesce("component", "id")))
    close = materialised(_close_components(rows.drop("n").join(members.select("id", "component", "signature"), "id"), percent))
    joined = components(_component_links(close, members, sets, percent))
    final = members.select("id", "component").join(joined.select(F.col("id").alias("component"), F.col("component").alias("merged")), "component", "left")
    named = distinct.select("s1", "s2", "id").join(final, "id", "left").select(
        "s1", "s2", F.coalesce("merged", "component", "id").alias("component_id"))
    return known.join(named, ["s1", "s2"], "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; all rows that carry this id stay."""
    found = near_duplicates(docs, shingle_words, percent)
    return anti_join_small(docs, found.filter("doc_id <> component_id"), "doc_id").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document by two-word shingles; ``kept`` marks one of each component."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
