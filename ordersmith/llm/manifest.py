"""A Merkle manifest: one digest that commits to every row of a dataset, with proofs for single rows.

Each source has a tree.  Its leaves are digests of rows in order of their ids, and every
node is the digest of up to sixteen nodes next to each other.  The roots of the sources are
the leaves of one more tree, whose root stands for the whole dataset.

The trees are stored as records from a digest to its children.  A proof for a leaf is found by
descending from the root: the digits of the leaf's rank, in base sixteen, say which child to take,
and the children not taken are its siblings.  Read from the leaf up, they are all that is needed to compute
the root again.  Requests for leaves below the same node descend together until they part, so the records
near the root are read once and not once per row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import staged
from ordersmith.operators.ordering import with_position
from ordersmith.session import checkpointed

FANOUT = 16


def sha256(*parts: Column) -> Column:
    """Lowercase hex digest of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row.  Each value is written with its length in bytes, so no two rows read alike; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return sha256(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    ))


class Manifest(NamedTuple):
    """``leaves`` has (branch, rank, ...) per row, ``trees`` the records (branch, rank, digest, children) of each
    height of the sources' trees, ``top`` those of the tree above them, and ``roots`` (branch, place, digest, height)."""

    leaves: DataFrame
    trees: list[DataFrame]
    top: list[DataFrame]
    roots: DataFrame
    root: str | None


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``rank`` in its branch, from 0, and the branch's ``width``.

    A branch may span many partitions of the sorted rows; each part of it starts where the part before ended.
    """
    place = ["branch", *order]
    rows = checkpointed(
        leaves.repartitionByRange(*place).sortWithinPartitions(*place)
        .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    )
    whole = Window.partitionBy("branch")
    parts = rows.groupBy("branch", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).select(
        "branch", "part",
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("width"),
    )
    return rows.join(parts, ["branch", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _records(nodes: DataFrame) -> DataFrame:
    """The nodes above ``nodes``, for trees that have more than one left."""
    run = F.floor(F.col("rank") / FANOUT).alias("rank")
    children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda child: child["digest"])
    return (
        nodes.where("width > 1").groupBy("branch", run)
        .agg(children.alias("children"), F.ceil(F.first("width") / FANOUT).alias("width"))
        .withColumn("digest", sha256(F.array_join("children", "")))
    )


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Records of each height above (branch, rank, width, digest), and the roots (branch, digest, height)."""
    nodes = nodes.select("branch", "rank", "width", "digest")
    levels, roots = [], nodes.where("width = 1").withColumn("height", F.lit(0))
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        nodes = staged(_records(nodes), "manifest-records")
        levels.append(nodes)
        roots = roots.unionByName(nodes.where("width = 1").drop("children").withColumn("height", F.lit(len(levels))))
        widest = -(-widest // FANOUT)
    return levels, roots.select("branch", "digest", "height")


def build_manifest(df: DataFrame, digest: Column, id_col: str = "doc_id", source_col: str = "source", **carried: Column) -> Manifest:
    """Build the trees over one ``digest`` per row of ``df``.

    Sources are in order of code point and rows in order of their ids, null first.  Rows that repeat an id
    follow each other by digest.  ``carried`` columns stay with the leaves.  An empty table has no
    root.
    """
    branch = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    named = staged(df.select(
        branch.alias("branch"), F.col(id_col).alias("id"), digest.alias("digest"), *(c.alias(n) for n, c in carried.items())
    ), "manifest-leaves")
    leaves = staged(_ranked(named, ["id", "digest"]), "manifest-ranks")
    trees, roots = _grow(leaves)
    places = with_position(roots, ["branch"], name="place").withColumn("place", F.col("place") - 1)
    places = staged(places, "manifest-roots")
    top, root = _grow(places.select(
        F.lit("").alias("branch"), F.col("place").alias("rank"), F.lit(places.count()).alias("width"), "digest"
    ))
    found = root.first()
    return Manifest(leaves, trees, top, places, found and found.digest)


def _sides(children: Column, digit: Column) -> Column:
    """The children left and right of the one taken, each side as one text."""
    digit = digit.cast("int")
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"),
    )


NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def _descend(starts: DataFrame, levels: list[DataFrame], wanted: DataFrame) -> DataFrame:
    """Follow requests down to the lowest records: (branch, rank, subroot, path, children).

    ``starts`` has the roots (branch, digest, height, path) and ``wanted`` the lowest records asked for
    (branch, rank).  ``path`` holds the siblings of the way taken, the root's first.
    """
    asked = [wanted]
    for _ in levels[1:]:
        asked.append(asked[-1].select("branch", F.floor(F.col("rank") / FANOUT).alias("rank")).distinct())
    reached = None
    for height in range(len(levels), 0, -1):
        here = starts.where(F.col("height") == height).select(
            "branch", F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("subroot"), "path"
        )
        if reached is not None:
            below = reached.select("branch", "rank", "subroot", "path", "children", F.posexplode("children")).select(
                "branch", (F.col("rank") * FANOUT + F.col("pos")).alias("rank"), F.col("col").alias("digest"), "subroot",
                F.array_append("path", _sides(F.col("children"), F.col("pos"))).alias("path"),
            )
            here = here.unionByName(below.join(asked[height - 1], ["branch", "rank"]))
        # Equal nodes have equal children, so one record of each is enough.
        records = levels[height - 1].groupBy("digest").agg(F.first("children").alias("children"))
        reached = here.join(records, "digest").select("branch", "rank", "subroot", "path", "children")
    return reached


def inclusion_proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The way from each requested leaf to the root: columns of the leaf, ``subroot``, ``root`` and ``proof``.

    ``requests`` are rows of ``manifest.leaves``, all of them by default.  ``proof`` has one entry per height,
    the leaf's own first, with the siblings ``before`` and ``after`` as texts.
    """
    requests = manifest.leaves if requests is None else requests
    columns = [c for c in requests.columns if c not in ("branch", "rank", "width")]
    # The leaves of a run are asked for together.
    runs = staged(
        requests.groupBy("branch", F.floor(F.col("rank") / FANOUT).alias("rank"))
        .agg(F.collect_list(F.struct((F.col("rank") % FANOUT).alias("digit"), *columns)).alias("leaves")),
        "manifest-requests",
    )
    wanted = runs.select("branch", "rank")
    starts = manifest.roots.join(wanted.select("branch").distinct(), "branch", "left_semi").withColumn("path", F.expr(NO_PATH))
    if manifest.top:
        # The tree above the sources has one leaf per source.
        start = manifest.top[-1].select(
            "branch", "digest", F.lit(len(manifest.top)).alias("height"), F.expr(NO_PATH).alias("path")
        )
        above = starts.select(F.lit("").alias("branch"), F.floor(F.col("place") / FANOUT).alias("rank")).distinct()
        found = _descend(start, manifest.top, above).select("rank", "path", "children", F.posexplode("children")).select(
            (F.col("rank") * FANOUT + F.col("pos")).alias("place"),
            F.array_append("path", _sides(F.col("children"), F.col("pos"))).alias("path"),
        )
        starts = staged(starts.drop("path").join(found, "place"), "manifest-paths")
    # A source with a single row has no records: its leaf is its root.
    reached = starts.where("height = 0").select(
        "branch", F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"), "path",
        F.lit(None).cast("array<string>").alias("children"),
    )
    if manifest.trees:
        reached = reached.unionByName(_descend(starts, manifest.trees, wanted))
    own = F.when(F.col("children").isNull(), F.expr(NO_PATH)).otherwise(
        F.array(_sides(F.col("children"), F.col("leaf.digit")))
    )
    each = runs.join(reached, ["branch", "rank"]).select("subroot", "path", "children", F.explode("leaves").alias("leaf"))
    return each.select(
        *(F.col("leaf")[c].alias(c) for c in columns), "subroot", F.lit(manifest.root).alias("root"),
        F.concat(own, F.reverse("path")).alias("proof"),
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, sides: sha256(sides["before"], node, sides["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings, level by level from the leaf up, left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda sides: F.array(sides["before"], sides["after"]))), ""), 256)
