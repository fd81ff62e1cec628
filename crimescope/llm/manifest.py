"""A Merkle manifest of a table: one hash for all rows, and a proof for each.

Every row becomes a leaf hash.  The leaves of a group, in order, are hashed in
pairs until one hash is left, the group's; the groups' hashes, ordered by group,
are hashed likewise into the root.  A row's proof lists the siblings on its way
to the root, so whoever holds the root can check that row without the others.

Trees are built ``LEVELS`` levels at a time, from blocks of neighbouring nodes.
In a block each node learns the siblings up to the block's top.  Then the table of
nodes is joined with itself: a node takes over the siblings that the node at its
pointer holds, and its pointer.  Each join doubles the distance covered, until
every leaf reaches the root.

Rows that are equal in the order column are ordered by their hash; equal rows
are leaves of their own.  Null values and null groups count as values, which
differ from empty text.  An empty table gives an empty manifest.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimescope.llm.files import settle
from crimescope.session import new_work_dir

LEVELS = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
TAMPER_STEP = 7

#: A step of a proof is a byte that tells where the sibling stands, and its hash.
LEFT, RIGHT, ALONE = "00", "01", "02" + 64 * "0"
STEP_BYTES = 33
#: The level that names a whole tree, by the hash at its top.
TREE = -1


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts put together, as lower-case hex; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def framed(value: Column) -> Column:
    """A value with its length in front, so that neighbouring values can't run into each other."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _name(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(level).alias("level"), place.cast("long").alias("place"))


def _numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, in the order of their keys, and its number of ``members``."""
    order = ["tree", "key", "digest"]
    dealt = leaves.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
    lines = settle(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")), folder)
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = lines.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("line").alias("start"))
    start = F.col("start") - F.coalesce(F.sum("size").over(before), F.lit(0))
    runs = runs.select("tree", "part", start.alias("start"), F.sum("size").over(whole).alias("members"))
    return lines.join(runs, ["tree", "part"]).withColumn("place", F.col("line") - F.col("start")).drop("part", "line", "start", "key")


def _above(level: Column) -> Column:
    """The hashes of each two neighbours of a level, or of a last one alone."""
    runs = F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1))
    return F.transform(runs, lambda i: digest(F.get(level, 2 * i), F.get(level, 2 * i + 1)))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Neighbouring nodes in blocks, with the hashes of each level above them."""
    block = F.shiftright("place", LEVELS).alias("block")
    rows = nodes.groupBy("tree", "members", block).agg(F.array_sort(F.collect_list(F.struct("place", "digest", "node", "own"))).alias("nodes"))
    # A tree's only block ends at its top; all others climb the same number of levels.
    rows = rows.withColumn("height", sum((F.col("members") > (1 << level)).cast("int") for level in range(LEVELS)))
    rows = rows.withColumn("level_0", F.transform("nodes", lambda node: node["digest"]))
    for level in range(LEVELS):
        below = F.col(f"level_{level}")
        rows = rows.withColumn(f"level_{level + 1}", F.when(F.col("height") > level, _above(below)).otherwise(below))
    return rows


def _with_siblings(blocks: DataFrame, level: int) -> DataFrame:
    """The nodes of all blocks, with the siblings up to the block's top (``path``) and a pointer to it (``up``)."""

    def step(i: Column, height: int) -> Column:
        place = F.shiftright(i, height)
        side = F.when(place.bitwiseAND(F.lit(1)) == 1, LEFT).otherwise(RIGHT)
        sibling = F.get(F.col(f"level_{height}"), place.bitwiseXOR(F.lit(1)))
        return F.when(F.col("height") > height, F.coalesce(F.concat(side, sibling), F.lit(ALONE))).otherwise("")

    def climbed(node: Column, i: Column) -> Column:
        path = F.unhex(F.concat(*[step(i, height) for height in range(LEVELS)]))
        return F.struct(*[node[c].alias(c) for c in ("node", "digest", "own")], path.alias("path"))

    ends = F.col("members") <= 1 << LEVELS
    up = F.when(ends, _name(F.col("tree"), TREE, F.lit(0))).otherwise(_name(F.col("tree"), level + LEVELS, F.col("block")))
    return blocks.select(F.explode(F.transform("nodes", climbed)).alias("n"), up.alias("up")).select("n.*", "up")


def _trees(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """All nodes of the trees over ``leaves``, the hash at the top of each, and the most blocks on a way up."""
    nodes = _numbered(leaves, f"{folder}/leaves")
    nodes = nodes.withColumn("node", F.coalesce("node", _name(F.col("tree"), 0, F.col("place"))))
    most = nodes.agg(F.max("members")).first()[0] or 1
    climbed, tops = [], []
    for turn in range(max(1, -(-(most - 1).bit_length() // LEVELS))):
        blocks = settle(_blocks(nodes), f"{folder}/blocks-{turn}")
        ends, top = F.col("members") <= 1 << LEVELS, F.col(f"level_{LEVELS}")[0]
        climbed.append(_with_siblings(blocks, turn * LEVELS))
        tops.append(blocks.where(ends).select("tree", top.alias("top")))
        nodes = blocks.where(~ends).select(
            "tree",
            F.shiftright(F.col("members") + (1 << LEVELS) - 1, LEVELS).alias("members"),
            F.col("block").alias("place"),
            top.alias("digest"),
            _name(F.col("tree"), (turn + 1) * LEVELS, F.col("block")).alias("node"),
            F.lit(None).cast(leaves.schema["own"].dataType).alias("own"),
        )
    return reduce(DataFrame.unionByName, climbed), reduce(DataFrame.unionByName, tops), len(climbed)


def _jump(nodes: DataFrame, distance: int, copies: int) -> DataFrame:
    """Nodes that add to their siblings those that the node at their pointer holds, and take over its pointer.

    All pointers reach ``distance`` levels up, so inside a tree only every second node at this distance is asked."""
    level, shared = F.col("node.level"), (F.col("node.level") == TREE) | (F.col("node.tree") == "")
    # Far up, many nodes point to few, so these are copied and each copy answers a share of the others.
    asked = nodes.where(shared | (level % (2 * distance) == distance)).select(
        F.col("node").alias("up"),
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        F.struct("path", "subroot", "up").alias("next"),
    )
    asking = nodes.where(shared | (level % (2 * distance) == 0)).withColumn("copy", F.pmod(F.xxhash64("node"), F.lit(copies)).cast("int"))
    return asking.join(asked, ["up", "copy"], "left").select(
        "node",
        "digest",
        "own",
        F.concat("path", F.coalesce("next.path", F.lit(b""))).alias("path"),
        F.coalesce("subroot", "next.subroot").alias("subroot"),
        F.coalesce("next.up", "up").alias("up"),
    )


def prove(rows: DataFrame, leaf: Column, group: Column, key: Column, own: Column, folder: str) -> DataFrame:
    """For each row ``own``, its ``leaf`` hash, the ``subroot`` of its group, the ``root`` of all and its ``proof``.

    ``own`` is a struct of columns to carry along.  Trees are ordered by ``group``
    and leaves by ``key``.  Stages are stored under ``folder``."""
    unnamed = F.lit(None).cast("struct<tree: string, level: int, place: long>").alias("node")
    # Hashed once and stored, since finding the ranges of the order reads the rows twice.
    leaves = settle(rows.select(framed(group).alias("tree"), group.alias("group"), key.alias("key"), leaf.alias("digest"), own.alias("own"), unnamed), f"{folder}/rows")
    lower, tops, below = _trees(leaves.drop("group"), f"{folder}/groups")
    subroots = tops.join(leaves.select("tree", "group").distinct(), "tree").select(
        F.lit("").alias("tree"),
        F.col("group").alias("key"),
        F.col("top").alias("digest"),
        F.lit(None).cast(leaves.schema["own"].dataType).alias("own"),
        _name(F.col("tree"), TREE, F.lit(0)).alias("node"),
    )
    upper, top, above = _trees(subroots, f"{folder}/root")
    root = top.first()
    subroot = F.when(F.col("node.level") == TREE, F.col("digest")).alias("subroot")
    nodes = lower.unionByName(upper).select("*", subroot)
    copies, distance = 1, LEVELS
    for turn in range((below + above - 1).bit_length()):
        nodes = _jump(settle(nodes, f"{folder}/nodes-{turn}"), distance, copies)
        copies, distance = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * distance
    return nodes.where(F.col("node.level") == 0).select(
        "own", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.top).alias("root"), F.col("path").alias("proof")
    )


def _steps(proof: Column) -> Column:
    """Where each step of a proof starts, from 1."""
    return F.when(F.length(proof) > 0, F.sequence(F.lit(1), F.length(proof), F.lit(STEP_BYTES))).otherwise(F.array().cast("array<int>"))


def _sibling(proof: Column, step: Column) -> Column:
    """The hash in a step, or null where the node had no sibling."""
    hashed = F.lower(F.hex(F.substring(proof, step + 1, F.lit(STEP_BYTES - 1))))
    return F.when(F.substring(proof, step, F.lit(1)) != F.unhex(F.lit(ALONE[:2])), hashed)


def siblings(proof: Column) -> Column:
    """The hashes of a proof, from leaf to root."""
    return F.filter(F.transform(_steps(proof), lambda step: _sibling(proof, step)), lambda h: h.isNotNull())


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf hash and a proof."""

    def above(node: Column, step: Column) -> Column:
        sibling, left = _sibling(proof, step), F.substring(proof, step, F.lit(1)) == F.unhex(F.lit(LEFT))
        return F.when(left, digest(sibling, node)).otherwise(digest(node, sibling))

    return F.aggregate(_steps(proof), leaf, above)


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a manifest by language, and whether its proof holds after every seventh
    (by a hash of the id) had its length changed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string")) % TAMPER_STEP == 0

    def leaf(n_chars: Column) -> Column:
        return digest(*[framed(n_chars if c == "n_chars" else F.col(c)) for c in LEAF_COLUMNS])

    # A changed length changes the whole hash, so only those leaves are hashed twice.
    found = F.when(tampered, leaf(F.col("n_chars") + 1))
    own = F.struct("doc_id", found.alias("found"))
    proofs = prove(docs, leaf(F.col("n_chars")), F.col("lang"), F.col("doc_id"), own, new_work_dir(spark, "manifest"))
    checked = proofs.select(
        "own.doc_id",
        "leaf",
        "subroot",
        "root",
        digest(siblings(F.col("proof"))).alias("proof_sha256"),
        folded(F.coalesce("own.found", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
