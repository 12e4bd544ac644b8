"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is a line of text; a longer line counts as several paragraphs of
``PARAGRAPH`` characters.  Paragraphs are hashed, ``SECTION`` neighbouring
hashes make the hash of a section, all sections make the root.  Every hash has
128 bits, so that equal roots mean equal texts in any corpus; where roots differ, following the differing branches leads
to the first edited paragraph without comparing texts.  Everything here is a
column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.ordering import numbered

PARAGRAPH = 64
SECTION = 16


def merkle_tree(text: Column) -> Column:
    """Struct of ``paragraphs`` and ``sections``, the hashes of each in order."""
    lines = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PARAGRAPH}}}\n?|\n"), F.lit(0))
    return _grown(F.transform(lines, lambda line: F.md5(line)), text == "")


def _grown(leaves: Column, is_empty: Column) -> Column:
    """The tree over paragraph hashes."""
    tree = F.transform(F.array(leaves), lambda p: F.struct(p.alias("paragraphs"), F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / SECTION).cast("int"), F.lit(1)),
        lambda i: F.md5(F.concat_ws("", F.slice(p, i * SECTION + 1, SECTION)))).alias("sections")))[0]
    empty = F.struct(F.expr("cast(array() as array<string>)").alias("paragraphs"),
                     F.expr("cast(array() as array<string>)").alias("sections"))
    return F.when(is_empty, empty).otherwise(tree)


def packed(text: Column) -> Column:
    """The paragraph hashes of a text as plain bytes, the smallest form to send a tree in."""
    return F.unhex(F.concat_ws("", merkle_tree(text)["paragraphs"]))


def unpacked(hashes: Column) -> Column:
    """The tree whose paragraph hashes were packed."""
    leaves = F.regexp_extract_all(F.lower(F.hex(hashes)), F.lit(".{32}"), F.lit(0))
    return _grown(leaves, F.length(hashes) == 0)


def root(tree: Column) -> Column:
    """The fingerprint of a text: the hash of its section hashes."""
    return F.md5(F.concat_ws("", tree["sections"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct paragraphs of the larger tree found in both; 1 for equal trees."""
    both = F.size(F.array_intersect(a["paragraphs"], b["paragraphs"]))
    most = F.greatest(F.size(F.array_distinct(a["paragraphs"])),
                      F.size(F.array_distinct(b["paragraphs"])))
    return F.when(a["sections"] == b["sections"], 1.0).otherwise(both / most)


def first_difference(a: Column, b: Column) -> Column:
    """Number of the first paragraph (from 0) that differs, found down the branches; else null."""
    def differing(x: Column, y: Column) -> Column:
        return F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True) - 1

    section = differing(a["sections"], b["sections"]).cast("int")
    inside = differing(F.slice(a["paragraphs"], section * SECTION + 1, SECTION),
                       F.slice(b["paragraphs"], section * SECTION + 1, SECTION))
    return F.when(section >= 0, section * SECTION + inside)


def next_documents(texts: DataFrame) -> DataFrame:
    """For each id (``no_id``, ``id``), ``next_no_id``, ``next_id`` in descending order.

    After the last comes the first.  Only ids and lengths are sorted.
    """
    ids = texts.groupBy("no_id", "id").agg(F.max(F.char_length("text")).alias("n"))
    order = numbered(ids, [F.col("no_id"), F.col("id").desc()])
    last = order.select(F.lit(1)).count() - 1
    after = order.select(F.when(F.col("position") == 0, last).otherwise(F.col("position") - 1)
                         .alias("position"), F.col("no_id").alias("next_no_id"),
                         F.col("id").alias("next_id"))
    return order.join(after, "position").drop("position")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text) and an edited copy of every text.

    The edited copy ends with the beginning of the next document (descending
    doc_id, the first after the last) in place of its own last third.  Returns
    ``doc_id``, ``n_chars``, ``edited`` (the text), the trees ``tree``,
    ``edited_tree`` and ``next_tree``.  A null text counts as empty.  Rows
    without an id come last in the order.  Rows that share an id are all kept
    and count as one document in the order, represented by its least text.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").isNull().alias("no_id"),
                        F.coalesce("doc_id", F.lit(0)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.repartition("no_id", "id")  # both joins use this one shuffle of the texts
    links = next_documents(texts)
    heads = (dealt.join(links.select(F.col("next_no_id").alias("no_id"), F.col("next_id").alias("id"),
                                     F.col("no_id").alias("for_no_id"), F.col("id").alias("for_id"),
                                     F.floor(F.col("n") / 3).cast("int").alias("take")),
                        ["no_id", "id"])
             .select(F.col("for_no_id").alias("no_id"), F.col("for_id").alias("id"),
                     F.struct(F.expr("substring(text, 1, take)").alias("head"),
                              packed(F.col("text")).alias("hashes")).alias("next"))
             .groupBy("no_id", "id").agg(F.min("next").alias("next")))
    edited = F.expr("concat(substring(text, 1, n_chars - n_chars div 3), "
                    "substring(next.head, 1, n_chars div 3))")
    return (dealt.join(heads, ["no_id", "id"])
            .withColumn("n_chars", F.char_length("text"))
            .withColumn("edited", edited)
            .select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"),
                    F.col("n_chars").cast("long").alias("n_chars"), "edited",
                    merkle_tree(F.col("text")).alias("tree"),
                    merkle_tree(F.col("edited")).alias("edited_tree"),
                    unpacked(F.col("next.hashes")).alias("next_tree")))
