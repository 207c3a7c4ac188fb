"""Merkle manifest of a corpus: a root hash over all rows and an inclusion proof for each row.

Each row's fields are hashed into a leaf. Within a source, leaves are sorted by id, and each *run*
of up to ``arity`` consecutive siblings is hashed into a parent until one node remains, the
*subroot*. The subroots are sorted by source and combined into the root in the same way. Digests are
SHA-256, encoded as lowercase hex.

Proofs are built by pointer jumping. Each node starts with a pointer to its parent and a path
holding its siblings. A self-join appends the target node's path and advances the pointer to that
node's ancestor. This doubles the distance, so a tree of depth d needs about log2(d) joins. No task
holds more than one run or a bounded share of one ancestor's descendants, and no Python runs on the
executors.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from loanstream.llm.workers import quoted
from loanstream.operators.scans import last_before, range_scan, sum_before
from loanstream.runtime.scratch import broadcast_if_small, materialize
from loanstream.runtime.versions import VersionedOutput

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
POINTERS_PER_KEY = 256

# Source tree names are prefixed so that the null source sorts first and names cannot collide.
_NULL_TREE = ""
_SOURCE_MARK = "+"
_TOP_TREE = "top"
_PATH_TYPE = "array<struct<before: binary, after: binary>>"
_ROOT_FILE = "root.json"


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` (None for an empty corpus) and its ``proofs``, one row per leaf.

    Each proof has the ``doc_id``, the ``source``, the leaf's ``position`` within the source, the
    ``leaf`` and ``subroot`` digests, and ``repeated``, which flags a duplicate of the previous leaf.
    Its ``path`` has one step per level: the raw sibling digests ``before`` and ``after`` the node.
    """

    root: str | None
    proofs: DataFrame


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    arity: int = ARITY,
    pointers_per_key: int = POINTERS_PER_KEY,
) -> Manifest:
    """Build a Merkle tree over each row's ``fields``, with an inclusion proof for every leaf.

    Requires ``doc_id`` and ``source`` columns. Null hashes differently from every value, including
    the empty string, and texts are hashed as stored, without truncation. Null sources and ids sort
    first. Rows with the same id are ordered by leaf digest, and each duplicate row gets its own
    leaf. Other columns are ignored.
    """
    if arity < 2:
        raise ValueError("a run must hold at least two nodes")
    source_levels = _build_levels(_build_leaves(docs, fields), arity)
    source_runs = reduce(DataFrame.union, source_levels)
    top_levels = _build_levels(_build_source_roots(source_runs), arity)
    root_row = top_levels[-1].select(col("children")[0]["digest"]).first()

    runs = reduce(DataFrame.union, top_levels, source_runs.filter(~_is_tree_root()))
    nodes, distance = _build_parent_pointers(runs), 1
    while distance < len(source_levels) + len(top_levels) - 1:
        nodes = materialize(_jump(nodes, distance, arity, pointers_per_key))
        distance *= 2
    tree = col("node.tree")
    proofs = nodes.filter("node.level = 0").select(
        "entry.doc_id",
        when(tree != _NULL_TREE, substr(tree, lit(len(_SOURCE_MARK) + 1))).alias(
            "source"
        ),
        col("node.index").alias("position"),
        "entry.leaf",
        "subroot",
        "entry.repeated",
        "path",
    )
    return Manifest(root_row[0] if root_row else None, proofs)


def save_manifest(manifest: Manifest, path: str) -> None:
    """Publish the manifest as a new version under ``path`` so it persists across applications.

    Earlier versions are retained. After an interrupted save, `load_manifest` returns the previous one.
    """
    versions = VersionedOutput(manifest.proofs.sparkSession, path)
    draft = versions.draft()
    manifest.proofs.write.parquet(f"{draft}/proofs")
    (draft / _ROOT_FILE).write_bytes(json.dumps({"root": manifest.root}).encode())
    versions.publish(draft)


def load_manifest(
    spark: SparkSession, path: str, trusted_root: str | None = None
) -> Manifest:
    """Load the latest manifest under ``path``. Raises `FileNotFoundError` if there is none.

    Anyone who can tamper with a corpus may also be able to modify its manifest. Pass an
    independently obtained ``trusted_root`` to verify rows without trusting the stored proofs.
    """
    version = VersionedOutput(spark, path).current()
    stored_root = json.loads((version / _ROOT_FILE).read_bytes())["root"]
    root = stored_root if trusted_root is None else trusted_root
    return Manifest(root, (version / "proofs").load(spark.read))


def verify_documents(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Recompute the root from each row's leaf and proof, and compare it with the manifest root.

    Returns the proof columns plus ``found_leaf``, ``copies``, ``folded_root`` and ``verified``.
    Identical rows are deduplicated and counted in ``copies``. Rows are joined to proofs on id, or
    on leaf digest if the id is null or not unique in the manifest. Unmatched rows and unmatched
    proofs are both returned, with ``folded_root`` null and ``verified`` false.
    """
    distinct_proofs = manifest.proofs.filter("NOT repeated").drop("repeated")
    duplicate_ids = broadcast_if_small(
        distinct_proofs.groupBy("doc_id").count().filter("count > 1")
    )

    def add_join_key(df: DataFrame, leaf: str) -> DataFrame:
        unique_id = when(col("count").isNull(), col("doc_id").cast("string"))
        with_id_counts = df.join(duplicate_ids, "doc_id", "left")
        return with_id_counts.withColumn("key", coalesce(unique_id, leaf)).drop("count")

    hashed_docs = docs.select(
        col("doc_id").cast("long"), leaf_digest(fields).alias("found_leaf")
    )
    distinct_docs = hashed_docs.groupBy(*hashed_docs.columns).agg(
        F.count("*").alias("copies")
    )
    keyed_docs = add_join_key(distinct_docs, "found_leaf").withColumnRenamed(
        "doc_id", "found_id"
    )
    recomputed = (
        add_join_key(distinct_proofs, "leaf")
        .join(keyed_docs, "key", "full")
        .withColumn("doc_id", coalesce("doc_id", "found_id"))
        .withColumn("folded_root", fold_path(col("found_leaf"), col("path")))
    )
    is_verified = col("folded_root").eqNullSafe(manifest.root or "")
    return recomputed.withColumn("verified", is_verified).drop("key", "found_id")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<bytes>:<value>``, or as ``-`` if null."""
    values = (quoted(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """Compute the root digest from a leaf and its proof path."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(_as_hex(step["before"]), node, _as_hex(step["after"])), 256)

    return aggregate(path, leaf, hash_parent)


def path_digest(path: Column) -> Column:
    """Hash all siblings in a proof path into one digest, ordered leaf to root and left to right."""
    levels = transform(
        path, lambda step: _as_hex(concat(step["before"], step["after"]))
    )
    return sha2(array_join(levels, ""), 256)


def _as_hex(digests: Column) -> Column:
    return lower(F.hex(digests))


def _node_key(level: int) -> Column:
    return struct("tree", lit(level).alias("level"), "index").alias("node")


def _is_tree_root() -> Column:
    """Check whether a run holds only its tree's root.

    Runs fill from the left, so a single child in the first run is the only node on its level.
    """
    return (col("node.index") == 0) & (size("children") == 1)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build the leaf level of each source's ``tree``, with one ``child`` and ``index`` per row."""
    tree_name = concat(lit(_SOURCE_MARK), col("source").cast("string"))
    row = struct(
        col("doc_id").cast("long").alias("doc_id"), leaf_digest(fields).alias("leaf")
    )
    hashed_docs = docs.select(
        coalesce(tree_name, lit(_NULL_TREE)).alias("tree"), row.alias("row")
    )
    leaf = col("row.leaf")
    ranked = range_scan(
        materialize(hashed_docs),
        ["tree"],
        ["row"],
        index=sum_before(lit(1)),
        last=last_before(leaf),
    )
    child = struct(
        _node_key(0),
        leaf.alias("digest"),
        lit(1).cast("long").alias("leaves"),
        col("row").withField("repeated", leaf.eqNullSafe(col("last"))).alias("entry"),
    )
    return ranked.select("tree", "index", child.alias("child"))


def _build_source_roots(source_runs: DataFrame) -> DataFrame:
    """Build the top tree's lowest level from the subroots, preserving their original node keys."""
    subroots = source_runs.filter(_is_tree_root()).select(
        lit(_TOP_TREE).alias("tree"),
        col("node.tree").alias("source"),
        col("children")[0].alias("child"),
    )
    return range_scan(subroots, ["tree"], ["source"], index=sum_before(lit(1)))


def _build_levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Materialize one DataFrame of runs per level: parent ``node``, ``children`` and ``leaves``."""
    null_entry = lit(None).cast(nodes.schema["child"].dataType["entry"].dataType)
    sorted_children = sort_array(collect_list(struct("place", "child")))["child"]
    digest = sha2(array_join("children.digest", ""), 256)
    levels = []
    while not levels or not nodes.isEmpty():
        runs = (
            nodes.withColumns(
                {"place": col("index"), "index": expr(f"index div {arity}")}
            )
            .groupBy("tree", "index")
            .agg(
                sorted_children.alias("children"), F.sum("child.leaves").alias("leaves")
            )
        )
        levels.append(
            materialize(runs.select(_node_key(len(levels) + 1), "children", "leaves"))
        )
        parent = struct(
            "node", digest.alias("digest"), "leaves", null_entry.alias("entry")
        )
        nodes = (
            levels[-1].filter(~_is_tree_root()).select("node.*", parent.alias("child"))
        )
    return levels


def _build_parent_pointers(runs: DataFrame) -> DataFrame:
    """Return each ``node`` with its parent as ``ancestor`` (null for the root) and the ``path`` to it.

    Rows also carry the leaf counts of the node and its ancestor, and any ``subroot`` on the path.
    """
    in_top_tree = col("node.tree") == _TOP_TREE
    position = col("place")

    def concat_siblings(start: Column, count: Column) -> Column:
        return unhex(array_join(F.slice("children.digest", start, count), ""))

    step = struct(
        concat_siblings(lit(1), position),
        concat_siblings(position + 2, size("children")),
    )
    return runs.select("*", posexplode("children").alias("place", "child")).select(
        "child.node",
        "child.leaves",
        "child.entry",
        when(~_is_tree_root(), col("node")).alias("ancestor"),
        col("leaves").alias("ancestor_leaves"),
        when(in_top_tree, col("child.digest")).alias("subroot"),
        when(_is_tree_root(), array())
        .otherwise(array(step))
        .cast(_PATH_TYPE)
        .alias("path"),
    )


def _jump(
    nodes: DataFrame, distance: int, arity: int, pointers_per_key: int
) -> DataFrame:
    """Double the pointer distance and drop the nodes that are no longer reachable from a leaf."""
    in_top_tree = col("node.tree") == _TOP_TREE
    level = col("node.level")

    def count_salt_buckets(leaf_count_col: str) -> Column:
        """Return how many salted copies a node needs for about ``pointers_per_key`` pointers each."""
        return ceil(
            least(leaf_count_col, lit(float(arity) ** distance)) / pointers_per_key
        )

    targets = nodes.filter(in_top_tree | (level % (2 * distance) == distance)).select(
        col("node").alias("ancestor"),
        explode(sequence(lit(0), count_salt_buckets("leaves") - 1)).alias("salt"),
        struct("ancestor", "ancestor_leaves", "subroot", "path").alias("onward"),
    )
    retained_nodes = nodes.filter(in_top_tree | (level % (2 * distance) == 0))
    updated_nodes = (
        retained_nodes.filter("ancestor IS NOT NULL")
        .withColumn(
            "salt", pmod(xxhash64("node"), count_salt_buckets("ancestor_leaves"))
        )
        .join(targets, ["ancestor", "salt"])
        .select(
            "node",
            "leaves",
            "entry",
            "onward.ancestor",
            "onward.ancestor_leaves",
            coalesce("subroot", "onward.subroot").alias("subroot"),
            concat("path", "onward.path").alias("path"),
        )
    )
    return updated_nodes.unionByName(retained_nodes.filter("ancestor IS NULL"))
