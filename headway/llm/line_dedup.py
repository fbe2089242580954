r"""Fuzzy line deduplication by MinHash, in DataFrame functions only.

A line is described by its character shingles: one starts at every word and takes
``SHINGLE_CHARS`` characters of it and the next three words, or the whole word if that is
longer. Starting at words keeps the set small without depending on where the line is cut.
Lines in scripts without spaces have one at every character. The line's signature is its
smallest shingle hashes; every two neighbours in it form a band, so lines alike to 0.8 share
a band with a probability over 0.99, and lines that merely share common phrases rarely do.

Lines that share a band are candidates. Pairing all of them would grow with the square of a
group, so each is first compared with a few leaders of its band, by the exact Jaccard
similarity of the shingle sets. Union-find over these links joins most of a group of copies.
Lines still outside the largest component of their band meet a few other leaders, and only
what is apart after that is compared with all lines of other components. Small sketches of the shingle sets
rule out pairs that cannot be alike before they leave the join, which spares lines that have
half of their words in common. No candidate pair that could connect two components is left out.

Of each component one line stays: the first in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import content_key, free_names
from headway.operators.graphs import component_labels
from headway.operators.joins import broadcast_if_small
from headway.session import fresh_dir

SHINGLE_CHARS = 12
SIGNATURE = 8
SKETCH_WORDS = 8  # of 64 bits; a power of two
LEADERS = 4  # lines of each band that all others in it are compared with
MORE_LEADERS = 16  # further ones, for the few lines that are still apart
# Up to this many changed documents travel to every task; more are shuffled.
BROADCAST_ROWS = 200_000
BITMAP_WORDS = 1 << 20  # of 64 bits; a power of two
UNSPACED = 24  # characters per word, on average, beyond which a line has no real words
# The text of a shingle is looked at from where it starts; then the match moves on by a word or a character.
AT_WORDS = rf"(?s)(?=([^ ]{{{SHINGLE_CHARS},}}|.{{1,{SHINGLE_CHARS}}}))[^ ]* ?"
EVERYWHERE = rf"(?s)(?=(.{{{SHINGLE_CHARS}}}))."


def normal(line: Column) -> Column:
    return F.lower(F.trim(line))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, though ``use`` has it inside a loop."""
    return F.get(F.transform(F.array(value), use), 0)


def shingles(line: Column) -> Column:
    """Hashes of a normalised line's shingles."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    unspaced = F.length(line) > UNSPACED * (spaces + 1)

    def found(pattern: str) -> Column:
        return F.regexp_extract_all(line, F.lit(pattern), F.lit(1))

    at_words = F.transform(found(AT_WORDS), lambda text: F.xxhash64(F.substring_index(text, " ", 4)))
    return F.array_distinct(F.when(unspaced, F.transform(found(EVERYWHERE), lambda text: F.xxhash64(text))).otherwise(at_words))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Every non-blank line: doc_id, content, position, line (normalised) and its hash as id."""
    exploded = docs.select("doc_id", content_key().alias("content"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    exploded = exploded.select("doc_id", "content", "position", normal(F.col("line")).alias("line")).where("line != ''")
    return exploded.withColumn("id", F.xxhash64("line"))


def may_be_alike(a: str, b: str, similarity: float) -> Column:
    """False only where the sketches ``a`` and ``b`` prove that two lines are less alike than ``similarity``."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    differ = reduce(add, [F.bit_count(F.col(f"{a}.p{w}").bitwiseXOR(F.col(f"{b}.p{w}"))) for w in range(SKETCH_WORDS)])
    differ = F.greatest(differ, F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")))
    return differ * (1 + similarity) <= total * (1 - similarity) + 1e-6


def sketches(sets: DataFrame) -> DataFrame:
    """id and sketch: the number of shingles, and the parity of how many fall on each of 512 bits.

    Bits that differ between two sketches are never more than the shingles that differ.
    """
    bit = F.expr("shiftleft(1L, cast(shiftright(x, 8) & 63 as int))")
    words = [F.bit_xor(F.when(F.col("x").bitwiseAND(SKETCH_WORDS - 1) == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"p{w}") for w in range(SKETCH_WORDS)]
    counted = sets.select("id", F.explode("s").alias("x")).groupBy("id").agg(F.count("*").alias("n"), *words)
    return counted.select("id", F.struct("n", *[f"p{w}" for w in range(SKETCH_WORDS)]).alias("sketch"))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (src, dst) of line ids whose shingle sets are alike enough, stored."""
    both = _stored(pairs.distinct()).join(sets.select(F.col("id").alias("src"), F.col("s").alias("a")), "src").join(
        sets.select(F.col("id").alias("dst"), F.col("s").alias("b")), "dst"
    )
    common = F.size(F.array_intersect("a", "b"))
    return _stored(both.where(common >= similarity * (F.size("a") + F.size("b") - common)).select("src", "dst"))


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "line-links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def probably_in(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines whose id is among ``ids``, and few others: a bitmap of fixed size goes to every task."""
    word, bit = (F.col("id").bitwiseAND(BITMAP_WORDS - 1)).cast("int"), F.expr("cast(shiftrightunsigned(id, 58) as int)")
    words = ids.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(id, 58) as int))")).alias("bits"))
    every = ids.sparkSession.range(BITMAP_WORDS).select(F.col("id").cast("int").alias("word")).join(words, "word", "left")
    row = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all"))
    bitmap = _stored(row.select(F.col("all.bits").alias("bitmap")))
    held = F.call_function("getbit", F.get("bitmap", word), bit) == 1
    return lines.join(F.broadcast(bitmap), held, "left_semi")


def line_components(lines: DataFrame, similarity: float) -> DataFrame:
    """id and component_id of every line that is like another one."""
    signature = F.slice(F.sort_array(shingles(F.col("line"))), 1, SIGNATURE)
    band = F.when(F.size("m") == 1, F.array(F.xxhash64(F.col("m")[0]))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("m") - 2), lambda i: F.xxhash64(F.get("m", i), F.get("m", i + 1)))
    )
    banded = lines.select("id", signature.alias("m")).select("id", F.explode(band).alias("band"))
    # Lines that stand in many documents are one id here.
    held = _stored(banded.distinct())
    shared = held.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    held = _stored(held.join(shared, "band"))
    wanted = held.select("id").distinct()
    # Most lines are like no other, so their text is dropped before it is shuffled.
    sets = probably_in(lines.select("id", "line"), wanted).dropDuplicates(["id"]).join(wanted, "id", "left_semi")
    sets = _stored(sets.select("id", shingles(F.col("line")).alias("s")))
    members = _stored(held.join(sketches(sets), "id"))

    def leaders(lines: DataFrame, salts: range) -> DataFrame:
        """A line of each band for every salt, as its hashes have it."""
        orders = [F.min(F.struct(F.xxhash64("id", F.lit(salt)), "id", "sketch", "c")) for salt in salts]
        return lines.groupBy("band").agg(F.array_distinct(F.array(*orders)).alias("of")).select("band", F.inline("of"))

    def linked(lines: DataFrame, others: DataFrame) -> DataFrame:
        """Links between lines of one band and different components."""
        others = others.select("band", F.col("id").alias("other"), F.col("sketch").alias("other_sketch"), F.col("c").alias("d"))
        pairs = lines.join(others, "band").where("c != d").where(may_be_alike("sketch", "other_sketch", similarity))
        return verified(pairs.select(F.least("id", "other").alias("src"), F.greatest("id", "other").alias("dst")), sets, similarity)

    def by_component(label: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The lines of bands with several components, and those outside the largest one."""
        lines = members.join(label, "id", "left").withColumn("c", F.coalesce("component_id", "id")).drop("component_id")
        sizes = lines.groupBy("band", "c").agg(F.count("*").alias("n")).groupBy("band")
        mixed = sizes.agg(F.max(F.struct("n", "c"))["c"].alias("largest"), F.count("*").alias("parts")).where("parts > 1").drop("parts")
        lines = _stored(lines.join(mixed, "band"))
        return lines, lines.where("c != largest")

    alone = members.withColumn("c", F.col("id"))
    label = component_labels(linked(alone, leaders(alone, range(LEADERS))))
    for last in (False, True):
        labelled, apart = by_component(label)
        links = linked(apart, labelled if last else leaders(labelled, range(LEADERS, LEADERS + MORE_LEADERS)))
        label = component_labels(links.unionByName(label.select(F.col("id").alias("src"), F.col("component_id").alias("dst"))))
    return label


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per document that loses lines: doc_id, content (tells apart texts of one id), dropped (positions from 0)."""
    lines = distinct_lines(docs)
    like = line_components(lines, similarity)
    places = lines.select("doc_id", "content", "position", "id")
    counted = places.groupBy("id").agg(F.min("doc_id").alias("holder"), F.count("*").alias("n"))
    grouped = counted.join(like, "id", "left").select("id", F.coalesce("component_id", "id").alias("component"), "holder", "n")
    keeper = grouped.groupBy("component").agg(F.min("holder").alias("keeper"), F.sum("n").alias("n")).where("n > 1")
    marked = _stored(grouped.select("id", "component").join(keeper.select("component", "keeper"), "component"))
    by_group = places.join(marked, "id").groupBy("doc_id", "content", "component", "keeper").agg(F.collect_set("position").alias("at"))
    keeps_one = F.col("doc_id").eqNullSafe(F.col("keeper"))
    dropped = F.when(keeps_one, F.array_except("at", F.array(F.array_min("at")))).otherwise(F.col("at"))
    return (
        by_group.select("doc_id", "content", dropped.alias("at")).where(F.size("at") > 0)
        .groupBy("doc_id", "content").agg(F.flatten(F.collect_list("at")).alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with one line left of each group of like lines; ``n_chars`` follows the text.

    Blank lines stay. A document that loses all its lines is left with an empty text; null
    texts stay null. A line held only by rows without a doc_id stays in each of them. Rows
    that are repeated whole lose the same lines.
    """
    of, content, dropped = free_names(docs, "_id", "_content", "_dropped")
    lost = _stored(repeated_lines(docs, similarity)).select(F.col("doc_id").alias(of), F.col("content").alias(content), F.col("dropped").alias(dropped))
    small = broadcast_if_small(lost, BROADCAST_ROWS)
    joined = docs.join(small, F.col("doc_id").eqNullSafe(F.col(of)) & (content_key() == F.col(content)), "left")

    def left(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(with_value(F.split("text", "\n"), left))
    result = joined.withColumn("text", text)
    return (result.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else result).select(*docs.columns)
