"""Near duplicates by shingle overlap: a blocked product of the document by shingle matrix.

Rows of the matrix are distinct shingle sets, so exact copies cost nothing.
Two rows link when their overlap reaches the threshold share of their union.

1. Blocks of documents ask which sets they own and how many sets hold each
   shingle.  A set ordered from its rarest shingle on must meet any partner in
   its first few columns; a set whose first columns belong to it alone has none
   and leaves.  Most documents leave here.
2. The most central set of each remaining column leads the column.  Sets that
   share a column thus share a leader, which turns thousands of equal columns
   into one group.  Each set is compared with its leaders.
3. Pairs of a group that are still in different components are compared exactly,
   in products of row blocks that one task can hold.  Pairs whose sizes rule out
   a link are discarded before their overlap is counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.blocks import (BLOCK, BUCKET, answered, answers_for, bucket_bits, in_blocks, joined, lists_of,
                                  text_bytes)
from visitlens.llm.shingles import Sets, shingle_sets
from visitlens.llm.words import Texts, pieces, texts_of
from visitlens.operators.components import smallest_labels
from visitlens.plans.workspace import new_workspace
from visitlens.sources.tables import read_parquet_table

#: Percentage of the union that the overlap of two linked documents reaches.
THRESHOLD = 75
#: Sets in one block of a product.
ROWS = 512


def _needed(size: np.ndarray, threshold: int) -> np.ndarray:
    """The least overlap of a set of this size with any partner."""
    return -(-threshold * size // 100)


def _read(block: pa.Table) -> tuple[pa.Table, Sets]:
    texts: Texts = texts_of(block["text"])
    parts = [shingle_sets(part) for _, _, part in pieces(texts)]
    sizes = np.concatenate([np.diff(x.bounds) for x in parts])
    return block, Sets(np.concatenate([x.names for x in parts]), np.concatenate([[0], np.cumsum(sizes)]),
                       np.concatenate([x.sets for x in parts]))


def _owned(sets: Sets, bits: int, elsewhere: pa.Table) -> np.ndarray:
    """Indices of the documents whose sets this block stands for."""
    names, first = np.unique(sets.sets, return_index=True)
    first = first[answers_for(names, bits, elsewhere) == 0]
    return np.sort(first[np.diff(sets.bounds)[first] > 0])


def _rows_of(sets: Sets, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the given documents one after another, and whose they are."""
    sizes = np.diff(sets.bounds)[docs]
    at = np.repeat(sets.bounds[docs] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return sets.names[at], np.repeat(np.arange(len(docs)), sizes)


def _by_step(table: pa.Table, step: int) -> pa.Table:
    return table.filter(pa.array(table["step"].to_numpy() == step))


def candidate_sets(docs: DataFrame, threshold: int) -> DataFrame:
    """One row for each document, with the columns of the sets that may have partners.

    Columns: doc_id, text_key, size, node (the name of the set), and for one
    document of each set that may have a partner: score (how common its shingles are),
    shared (its shingles that other sets hold, as bytes) and columns (those in
    which it must meet a partner).
    """
    n_bytes = text_bytes(docs)
    blocks = in_blocks(docs, n_bytes)
    set_bits, bits = bucket_bits(n_bytes // 256), bucket_bits(n_bytes // 8)

    def ask_sets(block: pa.Table) -> pa.Table:
        return lists_of(block[BLOCK][0].as_py(), np.unique(_read(block)[1].sets), set_bits)

    def in_earlier_block(lists: pa.Table) -> np.ndarray:
        lists = lists.combine_chunks()
        names, lengths = joined(lists["names"], np.uint64)
        blocks_of = np.repeat(lists[BLOCK].to_numpy(), lengths)
        order = np.lexsort((blocks_of, names))
        out = np.zeros(len(names), dtype=bool)
        out[order[1:]] = names[order][1:] == names[order][:-1]
        return out

    def ask_shingles(block: pa.Table, elsewhere: pa.Table) -> pa.Table:
        sets = _read(block)[1]
        names, counts = np.unique(_rows_of(sets, _owned(sets, set_bits, elsewhere))[0], return_counts=True)
        return lists_of(block[BLOCK][0].as_py(), names, bits, counts.astype(np.uint32))

    def commonness(lists: pa.Table) -> np.ndarray:
        """0 for a shingle of one set, else a number that grows with the logarithm of its sets."""
        names, _ = joined(lists["names"], np.uint64)
        counts, _ = joined(lists["more0"], np.uint32)
        _, which = np.unique(names, return_inverse=True)
        total = np.bincount(which, weights=counts)[which]
        return np.ceil(4 * np.log2(total))

    def finish(block: pa.Table, replies: pa.Table) -> pa.Table:
        block, sets = _read(block)
        docs_of = _owned(sets, set_bits, _by_step(replies, 1))
        names, owner = _rows_of(sets, docs_of)
        known, which = np.unique(names, return_inverse=True)
        common = answers_for(known, bits, _by_step(replies, 2))[which]
        size = np.diff(sets.bounds)[docs_of]
        first = size - _needed(size, threshold) + 1
        alone = np.bincount(owner[common == 0], minlength=len(size))
        score = np.bincount(owner, weights=common, minlength=len(size)) / np.maximum(1, size)
        order = np.lexsort((names, common, owner))
        place = np.arange(len(names)) - np.repeat(np.cumsum(size) - size, size)
        needed = (place < first[owner]) & (common[order] > 0)
        bounds = np.concatenate([[0], np.cumsum(size)])
        count = len(sets.sets)
        scores, shared, columns = [None] * count, [None] * count, [None] * count
        signed = names[order].view(np.int64)
        for i in np.flatnonzero(alone < first).tolist():
            a, b = bounds[i], bounds[i + 1]
            scores[docs_of[i]] = score[i]
            shared[docs_of[i]] = names[a:b][common[a:b] > 0].tobytes()
            columns[docs_of[i]] = signed[a:b][needed[a:b]]
        return pa.table({
            "doc_id": block["doc_id"], "text_key": block["text_key"], "size": np.diff(sets.bounds), "node": sets.sets.view(np.int64),
            "score": pa.array(scores, pa.float64()), "shared": pa.array(shared, pa.binary()),
            "columns": pa.array(columns, pa.list_(pa.int64())),
        })

    lists = f"{BLOCK} bigint, {BUCKET} int, names binary"
    copies = answered(blocks.groupBy(BLOCK).applyInArrow(ask_sets, lists), in_earlier_block)
    common = answered(blocks.groupBy(BLOCK).cogroup(copies.groupBy(BLOCK)).applyInArrow(
        ask_shingles, f"{lists}, more0 binary"), commonness)
    replies = copies.withColumn("step", F.lit(1)).unionByName(common.withColumn("step", F.lit(2)))
    return blocks.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(
        finish, "doc_id bigint, text_key bigint, size bigint, node bigint, score double, shared binary, columns array<bigint>")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Overlap of every left set with every right set: the product of two row blocks."""
    names = np.concatenate(right)
    columns, which = np.unique(names, return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in right])])
    out = np.zeros((len(left), len(right)), dtype=np.int64)
    for i, row in enumerate(left):
        hit = np.zeros(len(columns), dtype=np.int64)
        at = np.searchsorted(columns, row)
        at[at == len(columns)] = 0
        hit[at[columns[at] == row]] = 1
        total = np.concatenate([[0], np.cumsum(hit[which])])
        out[i] = total[bounds[1:]] - total[bounds[:-1]]
    return out


def _linked(overlap: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: int) -> np.ndarray:
    return 100 * overlap >= threshold * (left + right - overlap)


def _links(threshold: int):
    """Compare the two sides of one product and return links that join different components."""

    def compare(cell: pa.Table) -> pa.Table:
        sides = [cell.filter(cell["side"] if left else pc.invert(cell["side"])) for left in (True, False)]
        nodes, sizes, components, sets = [], [], [], []
        for side in sides:
            nodes.append(side["node"].to_numpy())
            sizes.append(side["size"].to_numpy())
            components.append(side["component"].to_numpy())
            sets.append([np.frombuffer(x.as_buffer(), np.uint64) for x in side["shared"]])
        found = ([], [])
        if len(nodes[0]) and len(nodes[1]):
            shared = [np.array([len(x) for x in one]) for one in sets]
            most = np.minimum(shared[0][:, None], shared[1][None])
            # Sizes alone rule out most pairs; a pair of one component is settled.
            possible = _linked(most, sizes[0][:, None], sizes[1][None], threshold)
            possible &= components[0][:, None] != components[1][None]
            rows = np.flatnonzero(possible.any(axis=1))
            columns = np.flatnonzero(possible.any(axis=0))
            if len(rows):
                overlap = overlaps([sets[0][i] for i in rows], [sets[1][i] for i in columns])
                hits = _linked(overlap, sizes[0][rows][:, None], sizes[1][columns][None], threshold)
                hits &= possible[np.ix_(rows, columns)]
                a, b = np.nonzero(hits)
                a, b = rows[a], columns[b]
                # One link for each pair of a row and a component is enough.
                _, keep = np.unique(np.stack([a, components[1][b]]), axis=1, return_index=True)
                found = (nodes[0][a[keep]], nodes[1][b[keep]])
        return pa.table({"src": pa.array(found[0], pa.int64()), "dst": pa.array(found[1], pa.int64())})

    return compare


def similarity_links(candidates: DataFrame, threshold: int) -> DataFrame:
    """Labels (node, label) of the components that candidate sets form."""
    sets = candidates.select("node", "size", "shared")
    columns = candidates.select("node", "score", F.explode("columns").alias("column"))
    leaders = columns.groupBy("column").agg(
        F.max(F.struct("score", "node")).alias("lead"), F.count(F.lit(1)).alias("members")
    ).where("members > 1").select("column", F.col("lead.node").alias("leader"))
    members = columns.join(leaders, "column").select("leader", "node").distinct().checkpoint()
    compare = _links(threshold)

    def product(left: DataFrame, right: DataFrame) -> DataFrame:
        """Links between the sides; each has leader, row_block, column_block, node and component."""
        keys = ["leader", "row_block", "column_block"]
        cells = left.withColumn("side", F.lit(True)).unionByName(right.withColumn("side", F.lit(False)))
        return cells.join(sets, "node").groupBy(*keys).applyInArrow(compare, "src bigint, dst bigint")

    def blocks_of(counted: str) -> Column:
        return F.ceil(F.col(counted) / ROWS).cast("int")

    # Each leader against its members.
    followers = members.where("leader != node")
    groups = followers.groupBy("leader").count().select("leader", blocks_of("count").alias("blocks"))
    right = followers.join(groups, "leader").select(
        "leader", F.lit(0).alias("row_block"), F.pmod(F.hash("node"), "blocks").alias("column_block"), "node",
        F.col("node").alias("component"))
    left = groups.select(
        "leader", F.lit(0).alias("row_block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("column_block"),
        F.col("leader").alias("node"), F.col("leader").alias("component"))
    links = product(left, right).checkpoint()
    labels = smallest_labels(links, candidates.select("node"))

    # Members outside the largest component of their group against all members.
    labelled = members.join(labels, "node").withColumnRenamed("label", "component")
    parts = labelled.groupBy("leader", "component").count()
    main = parts.groupBy("leader").agg(
        F.max(F.struct("count", "component")).alias("top"), F.sum("count").alias("all")
    ).select("leader", F.col("top.component").alias("main"), blocks_of("all").alias("column_blocks"),
             F.ceil((F.col("all") - F.col("top.count")) / ROWS).cast("int").alias("row_blocks")).where("row_blocks > 0")
    open_groups = labelled.join(main, "leader").checkpoint()

    def spread(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = open_groups.where("component != main").select(
        "leader", F.pmod(F.hash("node"), "row_blocks").alias("row_block"), spread("column_blocks").alias("column_block"),
        "node", "component")
    right = open_groups.select(
        "leader", spread("row_blocks").alias("row_block"), F.pmod(F.hash("node"), "column_blocks").alias("column_block"),
        "node", "component")
    return smallest_labels(links.union(product(left, right)), candidates.select("node"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, threshold: int) -> DataFrame:
    """doc_id, text_key, size and group of every document; no group for one without shingles."""
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"),
                         F.xxhash64(text).alias("text_key"))
    # Written once, since every later step reads some of its columns.
    path = new_workspace(spark, "near_duplicates").path("sets")
    candidate_sets(chosen, threshold).write.parquet(path)
    sets = spark.read.parquet(path)
    labels = similarity_links(sets.where("shared IS NOT NULL"), threshold)
    own = F.when(F.col("size") > 0, F.coalesce("label", "node"))
    return sets.select("doc_id", "text_key", "size", "node").join(labels, "node", "left").select(
        "doc_id", "text_key", "size", own.alias("group"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: int = THRESHOLD) -> DataFrame:
    """The group of near duplicates of every document.

    Two documents link when the shingles they share make up at least
    ``threshold`` percent of the shingles either has.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach from the
    document, itself included.  A NULL text, or one without words, has no
    shingles and no links.  A NULL id never names a group unless nothing else is
    in it.  Rows that share an id are separate documents; other columns are
    ignored.
    """
    rows = _grouped(docs, id_col, text_col, threshold)
    firsts = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first"))
    return rows.join(firsts, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: int = THRESHOLD) -> DataFrame:
    """The documents, all columns, without near duplicates: the one with the smallest id stays.

    Documents without words all stay.
    """
    rows = _grouped(docs, id_col, text_col, threshold)
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    firsts = rows.where("group IS NOT NULL").groupBy("group").agg(F.min(key).alias("k")).select(
        F.col("k.doc_id").alias("__id"), F.col("k.text_key").alias("__key"), F.lit(True).alias("__grouped"))
    empty = rows.where("group IS NULL").select("doc_id", "text_key", F.lit(False)).distinct()
    kept = firsts.union(empty)
    row_id, row_key = F.col(id_col).cast("bigint"), F.xxhash64(F.col(text_col).cast("string"))
    same = docs.withColumns({"__row_id": row_id, "__row_key": row_key}).join(
        kept, F.col("__row_id").eqNullSafe(F.col("__id")) & (F.col("__row_key") == F.col("__key")))
    # A row delivered twice is a copy like any other.
    turn = F.row_number().over(Window.partitionBy("__row_id", "__row_key").orderBy("__row_id"))
    return same.withColumn("__turn", turn).where("__turn = 1 OR NOT __grouped").select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shingle count and group of near duplicates."""
    return duplicate_groups(read_parquet_table(spark, sf_dir, "documents"))
