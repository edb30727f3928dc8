"""Threshold-scaled document sketches: every shingle hash below a fixed fraction is kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apsight.llm.text import whole_text

SHINGLE_WORDS = 5
# One shingle hash in 2**FRACTION_BITS is kept.
FRACTION_BITS = 2
WHITE_SPACE = " \t\n\x0b\f\r"
# Characters that one group of neighbouring documents holds, about.
GROUP_CHARS = 32 << 20
MAX_RANGES = 4096


def sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the sorted, distinct shingle hashes of ``text`` in the lowest fraction.

    Sketches of parts merge by union, and the share of one sketch found in another
    estimates containment whatever the documents' lengths. The smallest hash of a text
    always stays, so that short texts have a sketch too; a union keeps that promise.
    Shorter texts than a shingle hash whole; a text without words has an empty sketch.
    """
    clean = F.btrim(F.lower(text), F.lit(WHITE_SPACE))
    split = df.withColumn("__words", F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, "[\\x20\\x09-\\x0D]+")))
    word = F.col("__words")
    last = F.greatest(F.size(word) - SHINGLE_WORDS, F.lit(0))
    # A missing word leaves the hash as it is, which only texts under one shingle use.
    one = lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(SHINGLE_WORDS)])
    hashed = split.withColumn("__hashes", F.when(F.size(word) > 0, F.transform(F.sequence(F.lit(0), last), one)).otherwise(F.array().cast("array<bigint>")))
    hashes, limit = F.col("__hashes"), 1 << (64 - FRACTION_BITS)
    low = F.filter(hashes, lambda h: (h >= 0) & (h < limit))
    # Hashes count as unsigned, so negative ones come after all others.
    least = F.coalesce(F.array_min(F.filter(hashes, lambda h: h >= 0)), F.array_min(hashes))
    picked = hashed.withColumn("__low", low)
    kept = F.when((F.size("__low") > 0) | (F.size(hashes) == 0), F.array_sort(F.array_distinct("__low"))).otherwise(F.array(least))
    return picked.withColumn(name, kept).drop("__words", "__hashes", "__low")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second has; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b)) / F.size(a)
    return F.when(F.size(a) > 0, shared).otherwise((F.size(b) == 0).cast("double"))


def with_next_document(docs: DataFrame, enrich: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """Add to ``enrich(docs)`` the struct ``next``: ``columns`` of the row with the next lower ``doc_id``.

    The lowest row's next is the highest. Rows are dealt in ranges of ids, so that no task
    sorts them all; each range's last row takes the first of the range below. Rows with
    equal ids follow each other in the order of ``columns``; those without an id come last.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = min(MAX_RANGES, max(chars // GROUP_CHARS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    below = F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>"), lambda cut: cut < F.col("doc_id"))
    # Rows without an id have range -1, below all others.
    dealt = docs.withColumn("__range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(below)))
    order = [F.col("doc_id").desc(), *columns]
    near = Window.partitionBy("__range").orderBy(*order)
    found = enrich(dealt).withColumn("next", F.lead(F.struct(*columns)).over(near))
    # The first row of every range: one row each.
    ends = dealt.groupBy(F.col("__range").alias("__of")).agg(F.max("doc_id").alias("__end"))
    firsts = dealt.join(F.broadcast(ends), F.expr("__range = __of AND doc_id <=> __end")).drop("__of", "__end")
    firsts = enrich(firsts).groupBy("__range").agg(F.min(F.struct(*columns)).alias("first"))
    down = Window.orderBy(F.desc("__range"))
    highest = F.first("first").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("__range", F.coalesce(F.lead("first").over(down), highest).alias("__after"))
    joined = found.join(firsts, "__range").withColumn("next", F.coalesce("next", "__after"))
    return joined.drop("__range", "__after")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Sketch every text and its edited form, and compare both with the original.

    The edited text has its last third replaced by the beginning of the next document.
    Returns ``doc_id``, ``text``, ``edited``, both sketches and the containment of the
    text's sketch in the edited one (``near_edited``) and the next document's (``near_next``).
    Null texts count as empty; an empty table gives no rows; a single document is its own next.
    """
    read = docs.select("doc_id", whole_text().alias("text"))
    linked = with_next_document(read, lambda df: sketch(df, "text", "sketch"), ["text", "sketch"])
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    near_next = containment(F.col("sketch"), F.col("next.sketch"))
    changed = linked.select("doc_id", "text", "sketch", edited.alias("edited"), near_next.alias("near_next"))
    both = sketch(changed, "edited", "edited_sketch")
    return both.withColumn("near_edited", containment(F.col("sketch"), F.col("edited_sketch")))
