"""A Merkle manifest of a table: every row can be proved to belong to one root digest.

Rows are leaves. Within a group, leaves ascend by their id, and every ``FANOUT``
consecutive nodes become their digest until one is left; the groups' digests are
joined to the root in the same way.

A leaf's place is looked up instead of sorted for: each group keeps a bitmap of
its ids, 64 of them to a word, and a directory of how many ids lie before each
word, so the place is one entry of the directory and a count of bits. Nodes are
then keyed by the place of the node above them and laid into its slots, which
spreads a group of any size over all tasks. Texts are read once; all that moves
is digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprofile.llm.storage import stored

FANOUT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bits of a word's number that one step of the directory covers, so that no task adds up more than 2**20 entries.
_STEP = 20


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as ``-`` if null, else its length in bytes, a colon and its text."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _with_directory(words: DataFrame) -> DataFrame:
    """Words of bitmaps (group, word, n ids in it) with ``before``, the group's ids in earlier words, and all its ids."""
    upper = lambda c: F.shiftright(c, _STEP)
    earlier = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pages = words.groupBy("group", upper("word").alias("word")).agg(F.sum("n").alias("n"))
    volumes = pages.groupBy("group", upper("word").alias("word")).agg(F.sum("n").alias("n"))
    volumes = volumes.select("group", F.col("word").alias("volume"), earlier("group").alias("in_volumes"), F.sum("n").over(Window.partitionBy("group")).alias("width"))
    pages = pages.withColumn("volume", upper("word")).select("group", F.col("word").alias("page"), "volume", earlier("group", "volume").alias("in_pages"))
    return (
        words.withColumn("page", upper("word")).withColumn("in_words", earlier("group", "page"))
        .join(pages.join(volumes, ["group", "volume"]), ["group", "page"])
        .withColumn("before", F.expr("in_words + in_pages + in_volumes")).drop("page", "volume", "in_words", "in_pages", "in_volumes")
    )


def ranked(rows: DataFrame, number: str) -> DataFrame:
    """``rows`` with ``place``, how many rows of the same ``group`` have a smaller ``number`` (long), ``copies``, how many have the same, and ``width``, how many there are."""
    word, bit = F.shiftright(number, 6), F.col(number).bitwiseAND(F.lit(63)).cast("int")
    words = stored(
        rows.groupBy("group", word.alias("word"), bit.alias("bit")).agg(F.count("*").alias("n"))
        .groupBy("group", "word").agg(
            F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.sum("n").alias("n"),
            F.expr("collect_list(if(n > 1, struct(bit, n), null))").alias("repeated"),
        ),
        "manifest-bitmaps",
    )
    return (
        rows.withColumns({"word": word, "bit": bit}).join(_with_directory(words), ["group", "word"])
        .withColumn("place", F.expr(
            "before + bit_count(bits & ~shiftleft(-1L, bit)) + aggregate(repeated, 0L, (s, r) -> s + if(r.bit < bit, r.n - 1, 0))"
        ))
        .withColumn("copies", F.expr("coalesce(get(filter(repeated, r -> r.bit = bit), 0).n, 1)"))
        .drop("word", "bit", "bits", "n", "repeated", "before")
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their place in the group; rows that share an id go by digest, and equal rows by their number in the stored table."""
    found = stored(ranked(leaves, "number"), "manifest-places")
    for number in (F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"), F.col("row")):
        shared = found.where("copies > 1")
        if shared.isEmpty():
            break
        own = shared.select(
            F.concat_ws(" ", F.lower(F.hex("group")), "place").alias("group"), number.alias("number"), "row",
            F.struct("group", "place", "width").alias("outer"), "doc_id", "leaf", "received",
        )
        inner = ranked(own, "number").select(
            "outer.group", F.col("number"), "row", "doc_id", "leaf", "received", (F.col("outer.place") + F.col("place")).alias("place"), "copies", "outer.width"
        )
        found = stored(found.where("copies = 1").unionByName(inner), "manifest-places")
    return found.select("group", "place", "width", F.struct(F.col("leaf").alias("node"), "doc_id", "received").alias("slot"))


def _raised(nodes: DataFrame) -> DataFrame:
    """The next level: ``FANOUT`` nodes by place in the slots of one. A node that is alone in its group stays as it is."""
    node = F.expr("if(alone, slots[0].node, sha2(array_join(transform(slots, s -> s.node), ''), 256))")
    return (
        nodes.groupBy("group", F.expr(f"place div {FANOUT}").alias("place"), "width")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("place") % FANOUT).alias("at"), "slot"))).alias("slots"))
        .withColumns({"slots": F.col("slots.slot"), "alone": F.col("width") == 1, "width": F.ceil(F.col("width") / FANOUT)})
        .withColumn("node", node)
    )


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes`` (group, place, width, slot), one at least; in the last, every group has one node."""
    width, levels = nodes.agg(F.max("width")).first()[0] or 0, []
    while not levels or width > 1:
        levels.append(stored(_raised(nodes), "manifest-level"))
        nodes = levels[-1].select("group", "place", "width", F.struct("node").alias("slot"))
        width = -(-width // FANOUT)
    return levels


def _lowered(level: DataFrame, above: DataFrame) -> DataFrame:
    """What lies in the slots of a level, with the siblings of every node from there up to the root."""
    beside = "struct(array_join(transform(slice(slots, 1, at), s -> s.node), '') as before, array_join(transform(slice(slots, at + 2, %d), s -> s.node), '') as after)" % FANOUT
    return (
        level.drop("node", "width").join(above, ["group", "place"])
        .select("group", "place", "alone", "slots", "subroot", "proof", F.posexplode("slots").alias("at", "slot"))
        .select(
            "group", (F.col("place") * FANOUT + F.col("at")).alias("place"), "slot", "subroot",
            F.expr(f"if(alone, proof, concat(array({beside}), proof))").alias("proof"),
        )
    )


def proof_digest(proof: Column | str) -> Column:
    """Digest of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang", received: dict[str, Column] | None = None
) -> DataFrame:
    """(doc_id, leaf, received_leaf, subroot, root, proof) for every row of ``docs``.

    ``leaf`` is the digest of ``columns``, the first of which is the rows' id (an
    integer). ``received`` gives the values that another copy of the rows holds in
    some columns; ``received_leaf`` is their digest, the same as ``leaf`` without
    it, and :func:`folded` tells whether it still leads to ``root``. ``subroot`` is
    the digest of the row's group; groups ascend by the bytes of ``group``, null
    first, and there are few of them, such as languages. ``proof`` has the siblings
    of each level, those before and those after the node.

    A null id counts as the smallest number. Rows that share an id ascend by
    digest, so the root does not depend on the order of the rows. An empty table
    has an empty manifest. Other columns are ignored.
    """
    values = {c: F.col(f"`{c}`") for c in columns}
    leaves = stored(
        docs.select(
            F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("group"),
            F.coalesce(values[columns[0]].cast("long"), F.lit(-(1 << 63))).alias("number"),
            F.monotonically_increasing_id().alias("row"),
            values[columns[0]].alias("doc_id"),
            row_digest(list(values.values())).alias("leaf"),
            row_digest(list((values | (received or {})).values())).alias("received"),
        ),
        "manifest-leaves",
    )
    levels = _tree(_placed(leaves))
    order = Window.orderBy("group")
    tops = levels[-1].select(
        F.lit("").alias("group"), (F.row_number().over(order) - 1).cast("long").alias("place"),
        F.count("*").over(Window.partitionBy()).alias("width"), F.struct("node", F.col("group").alias("of")).alias("slot"),
    )
    upper = _tree(tops)
    root = upper[-1].select("node").first()
    above = upper[-1].select("group", "place", F.lit("").alias("subroot"), F.expr("cast(array() as array<struct<before:string,after:string>>)").alias("proof"))
    for level in reversed(upper):
        above = _lowered(level, above)
    above = above.select(F.col("slot.of").alias("group"), F.lit(0).cast("long").alias("place"), F.col("slot.node").alias("subroot"), "proof")
    for level in reversed(levels):
        above = _lowered(level, above)
    return above.select(
        "slot.doc_id", F.col("slot.node").alias("leaf"), F.col("slot.received").alias("received_leaf"), "subroot",
        F.lit(root.node if root else None).cast("string").alias("root"), "proof",
    )
