"""Exact similarity join of documents on their word n-grams, with a prefix tree.

Two documents are linked if their sets of n-grams have a Jaccard similarity of
``percent`` or more. No link is missed:

1. Documents with equal sets form a class, and only classes are compared.
2. An n-gram that occurs in one class only is never shared. A class with more of
   them than a link may lack has no partner; most documents leave here, by a
   quarter of their n-grams.
3. N-grams of the others are ordered by frequency. Linked classes share one of
   their rarest n-grams, as many as a link may lack and one more. Classes that
   share one belong to a family, so links lie within families.
4. The sets of a family are put into a tree of common beginnings, frequent
   n-grams first. A search goes down the tree with the n-grams shared so far,
   counted once for all sets below, and leaves out every branch where the
   remaining lengths cannot make up a link.

A family that is too large for one task is searched in blocks. Each block is
joined with itself first; then only what is not yet connected to the family's
largest component is searched in the other blocks. A task returns the links
that connect components, never all pairs.

Defined results: letters A-Z count as lower case and only ASCII white space
separates words. A text with fewer words than an n-gram is one n-gram; null
texts and texts without words have none and are linked with nothing. Texts and
words of any length count whole. Repeated rows are members of their class. A
null doc_id never names a component unless all its rows have none. An empty
table gives no rows. Other columns than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.components import components
from fieldbook.llm.files import stored
from fieldbook.llm.neardup import full_sets, mix, shingles

#: N-grams in the sets that one block is meant to hold.
BLOCK_ITEMS = 1 << 18

#: Places of the tree times searches that are looked at together.
SEARCH_ITEMS = 1 << 24

#: Set codes below this limit, a quarter of all, are looked at before full sets are.
SAMPLED_BELOW = np.uint64(2**62)


def sketch(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, text_key, n_shingles, class (a code of the set) and a quarter of its n-grams for each row."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size) for text in batch.column(2)]
            classes = [int((mix(x + np.uint64(1)).sum() + np.uint64(len(x))).astype(np.int64)) for x in sets]
            parts = [x[: np.searchsorted(x, SAMPLED_BELOW)].astype(np.int64) for x in sets]
            starts = pa.array(np.cumsum([0, *map(len, parts)]).astype(np.int32))
            sample = pa.ListArray.from_arrays(starts, pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))
            counts = pa.array([len(x) for x in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), counts, pa.array(classes, pa.int64()), sample],
                ["doc_id", "text_key", "n_shingles", "class", "sample"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(make, "doc_id long, text_key long, n_shingles long, class long, sample array<long>")


def spare(size: Column, percent: int) -> Column:
    """How many n-grams of a set a linked one may lack."""
    return size - F.ceil(size * percent / 100)


def with_possible_partner(rows: DataFrame, percent: int) -> DataFrame:
    """(class, text_key) of the sets whose sampled n-grams do not rule out a link."""
    seen = rows.select("class", F.explode("sample").alias("item")).groupBy("item")
    alone = seen.agg(F.min("class").alias("class"), F.max("class").alias("last")).where("class = last")
    alone = alone.groupBy("class").agg(F.count("*").alias("alone"))
    classes = rows.where("n_shingles > 0").groupBy("class").agg(F.first("text_key").alias("text_key"), F.first("n_shingles").alias("n"))
    possible = F.coalesce("alone", F.lit(0)) <= spare(F.col("n"), percent)
    return classes.join(alone, "class", "left").where(possible).select("class", "text_key")


def rare_items(sets: DataFrame, percent: int) -> DataFrame:
    """(item, class): of each set so many of its rarest shared n-grams that a linked set has one of them too."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, codes in zip(batch.column(0), batch.column(1)):
                items = pa.array(np.frombuffer(codes.as_buffer(), np.int64))
                yield pa.RecordBatch.from_arrays([items, pa.repeat(name, len(items)), pa.repeat(len(items), len(items))], ["item", "class", "n"])

    items = sets.select("class", "codes").mapInArrow(unpack, "item long, class long, n long")
    shared = items.groupBy("item").agg(F.count("*").alias("often")).where("often > 1")
    known = items.join(shared.hint("merge"), "item").groupBy("class").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("often", "item"))).alias("known"))
    wanted = spare(F.col("n"), percent) - (F.col("n") - F.size("known")) + 1
    return known.where(wanted > 0).select("class", F.explode(F.slice("known", F.lit(1), wanted.cast("int"))).alias("rare")).select("rare.item", "class")


def families(spark: SparkSession, rare: DataFrame) -> DataFrame:
    """(class, family): sets that share a rare n-gram are of one family, named by its smallest class."""
    first = rare.groupBy("item").agg(F.min("class").alias("a"), F.max("class").alias("last")).where("a < last")
    pairs = rare.join(first, "item").select("a", F.col("class").alias("b"))
    return components(spark, pairs).select(F.col("node").alias("class"), F.col("component").alias("family"))


class SetTree:
    """Distinct sorted number lists in a tree of common beginnings, searched for many lists at once."""

    def __init__(self, lists: list[np.ndarray]) -> None:
        source, begin, end, parent, ends_here = [0], [0], [0], [0], [-1]
        path, before = [0], np.zeros(0, np.uint32)
        for i in sorted(range(len(lists)), key=lambda i: lists[i].astype(">u4").tobytes()):
            length = min(len(before), len(lists[i]))
            differ = np.flatnonzero(before[:length] != lists[i][:length])
            common = int(differ[0]) if len(differ) else length
            while path[-1] and begin[path[-1]] >= common:
                path.pop()
            top = path[-1]
            if end[top] > common:  # the beginning that both share becomes a node of its own
                source.append(source[top]), begin.append(begin[top]), end.append(common)
                parent.append(parent[top]), ends_here.append(-1)
                begin[top], parent[top], path[-1] = common, len(source) - 1, len(source) - 1
            source.append(i), begin.append(common), end.append(len(lists[i])), parent.append(path[-1]), ends_here.append(i)
            path.append(len(source) - 1)
            before = lists[i]
        shortest = [n if i >= 0 else 1 << 62 for n, i in zip(end, ends_here)]
        longest = [n if i >= 0 else 0 for n, i in zip(end, ends_here)]
        for node in sorted(range(1, len(end)), key=end.__getitem__, reverse=True):
            above = parent[node]
            shortest[above], longest[above] = min(shortest[above], shortest[node]), max(longest[above], longest[node])
        self.end, self.ends_here, self.shortest, self.longest = map(np.array, (end, ends_here, shortest, longest))
        self.children = np.argsort(parent[1:], kind="stable") + 1
        self.first_child = np.searchsorted(np.array(parent[1:])[self.children - 1], np.arange(len(end) + 1))
        self.items = np.concatenate([lists[s][b:e] for s, b, e in zip(source, begin, end)]).astype(np.int64)
        self.item_end = np.cumsum(np.array(end) - begin)

    def search(self, lists: list[np.ndarray], percent: int, universe: int) -> tuple[np.ndarray, np.ndarray]:
        """(list searched for, list found) for all pairs that are linked."""
        sizes = np.array([len(x) for x in lists])
        own = np.concatenate([x + i * universe for i, x in enumerate(lists)]).astype(np.int64)
        holds = np.zeros(len(lists) * universe, bool)
        holds[own] = True
        query, node, shared = np.arange(len(lists)), np.zeros(len(lists), np.int64), np.zeros(len(lists), np.int64)
        found = []
        while len(query):
            n = self.first_child[node + 1] - self.first_child[node]
            child = np.repeat(self.first_child[node], n) + counting(n)
            query, node, shared = np.repeat(query, n), self.children[child], np.repeat(shared, n)
            if not len(query):
                break
            runs = self.item_end[node] - self.item_end[node - 1]
            at = np.repeat(self.item_end[node - 1], runs) + counting(runs)
            hits = holds[np.repeat(query * universe, runs) + self.items[at]]
            shared = shared + np.add.reduceat(hits, np.cumsum(runs) - runs, dtype=np.int64)
            last = query * universe + self.items[self.item_end[node] - 1]
            left = np.searchsorted(own, (query + 1) * universe) - np.searchsorted(own, last, "right")
            size = np.clip(self.end[node] + left, self.shortest[node], self.longest[node])
            best = shared + np.minimum(size - self.end[node], left)
            alive = 100 * best >= percent * (sizes[query] + size - best)
            query, node, shared = query[alive], node[alive], shared[alive]
            linked = (self.ends_here[node] >= 0) & (100 * shared >= percent * (sizes[query] + self.end[node] - shared))
            found.append(np.stack([query[linked], self.ends_here[node[linked]]]))
        return tuple(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1))


def counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def connecting_links(codes: list[np.ndarray], parts: np.ndarray, indexed: np.ndarray, searched: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between searched and indexed sets that connect different parts; enough of them to connect all that are linked."""
    sizes = np.array([len(x) for x in codes])
    _, items, often = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    place = np.empty(len(often), np.int64)
    place[np.argsort(-often, kind="stable")] = np.arange(len(often))
    lists = [np.sort(x) for x in np.split(place[items], np.cumsum(sizes)[:-1])]
    index, searches = np.flatnonzero(indexed), np.flatnonzero(searched)
    tree, parts, links = SetTree([lists[i] for i in index]), np.unique(parts, return_inverse=True)[1], []
    step = max(1, SEARCH_ITEMS // (len(often) + len(tree.items)))
    for start in range(0, len(searches), step):
        chosen = searches[start : start + step]
        one, other = tree.search([lists[i] for i in chosen], percent, len(often))
        one, other = chosen[one], index[other]
        while len(across := np.flatnonzero(parts[one] != parts[other])):
            a, b = one[across[0]], other[across[0]]
            links.append((a, b))
            parts[parts == parts[b]] = parts[a]
            one, other = one[across], other[across]
    return links


def links_in_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each family, x and y; rows are family, x, y, class, part, indexed and searched."""

    def search(table: pa.Table) -> pa.Table:
        names, parts = table.column("class").to_numpy(), table.column("part").to_numpy()
        codes = [np.frombuffer(c.as_buffer(), np.uint64) for c in table.column("codes").combine_chunks()]
        flags = (table.column(x).to_numpy(zero_copy_only=False) for x in ("indexed", "searched"))
        links = np.array(connecting_links(codes, parts, *flags, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})

    return rows.join(sets, "class").groupBy("family", "x", "y").applyInArrow(search, "a long, b long")


def block_of(blocks: str) -> Column:
    """The block of a class, of as many as the column says."""
    return F.pmod(F.xxhash64("class"), F.col(blocks)).cast("int")


def every(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def family_links(spark: SparkSession, sets: DataFrame, members: DataFrame, percent: int, block: int) -> DataFrame:
    """Links (a, b) that connect all linked sets (class, codes) within their families (class, family)."""
    yes, no = F.lit(True), F.lit(False)
    rows = members.join(sets.select("class", (F.octet_length("codes") / 8).alias("items")), "class")
    sizes = rows.groupBy("family").agg(F.ceil(F.sum("items") / block).cast("int").alias("blocks"))
    rows = stored(spark, rows.join(sizes, "family"), "family-members")
    # A family's first set takes part in every block, which connects the blocks of a family of copies.
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = rows.withColumn("x", F.explode(F.when(F.col("class") == F.col("family"), everywhere).otherwise(F.array(block_of("blocks")))))
    placed = placed.select("family", "x", F.lit(0).alias("y"), "class", F.col("class").alias("part"), yes.alias("indexed"), yes.alias("searched"))
    links = stored(spark, links_in_blocks(placed, sets, percent), "links")

    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links
    linked = components(spark, links).select(F.col("node").alias("class"), F.col("component").alias("part"))
    large = large.join(linked, "class", "left").withColumn("part", F.coalesce("part", "class"))
    parts = large.groupBy("family", "part").agg(F.count("*").alias("n"), F.sum("items").alias("items"))
    most = parts.groupBy("family").agg(F.max(F.struct("n", "part", "items")).alias("main"), F.sum("items").alias("items"))
    rests = F.ceil((F.col("items") - F.col("main.items")) / block).cast("int").alias("rests")
    large = large.join(most.select("family", F.col("main.part").alias("main"), rests).where("rests > 0"), "family")
    columns = ["class", "part", "indexed", "searched"]
    indexed = large.withColumns({"x": block_of("blocks"), "indexed": yes, "searched": no}).select("family", "x", every("rests").alias("y"), *columns)
    searched = large.where("part <> main").withColumns({"y": block_of("rests"), "indexed": no, "searched": yes})
    searched = searched.select("family", every("blocks").alias("x"), "y", *columns)
    return links.union(stored(spark, links_in_blocks(indexed.union(searched), sets, percent), "links"))


def similar_documents(
    spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK_ITEMS
) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to) of every row."""
    rows = stored(spark, sketch(documents, size), "sketches")
    wanted = stored(spark, with_possible_partner(rows, percent), "possible")
    # The wanted sets grow with the corpus, so they are not sent to every task, not even while they are few.
    sets = stored(spark, full_sets(documents, wanted.hint("merge"), size), "shingle-sets")
    members = stored(spark, families(spark, stored(spark, rare_items(sets, percent), "rare-items")), "families")
    links = family_links(spark, sets, members, percent, block)
    linked = components(spark, links).select(F.col("node").alias("class"), "component")
    named = rows.select("doc_id", "n_shingles", "class").join(linked, "class", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")).alias("component")
    named = named.select("doc_id", "n_shingles", component)
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word sequences."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return similar_documents(spark, documents, size=3, percent=90)
