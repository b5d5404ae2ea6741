"""Order MinHash fingerprints, which follow edit distance rather than shared words alone.

Runs of three words are hashed; repeats of a run are numbered by their order in the text
and hashed again with that number. Each of 64 ranges of the hash keeps its two smallest
numbered runs, puts them back in text order, and hashes the pair. Moving
passages around changes the pairs although the set of runs stays nearly the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

_PLACE = 2**24 - 1
#: Documents that share a range of ids, on average.
RANGE_ROWS = 512


def _slot(value: Column) -> Column:
    return F.shiftright(value, 58).bitwiseAND(F.lit(63))


def _numbered(runs: str, firsts: str) -> Column:
    """The sorted ``runs``, with a hash of its own for every repeat; ``firsts`` says where equal ones begin."""

    def number(first: Column, nth: Column) -> Column:
        last = F.coalesce(F.get(firsts, nth + 1), F.size(runs)) - 1
        again = lambda at: F.xxhash64(F.shiftright(F.get(runs, at), 24), at - first).bitwiseAND(F.lit(~_PLACE))
        return F.transform(F.sequence(first, last), lambda at: F.when(at == first, F.get(runs, at)).otherwise(
            again(at).bitwiseOR(F.get(runs, at).bitwiseAND(F.lit(_PLACE)))))

    return F.when(F.size(firsts) == F.size(runs), F.col(runs)).otherwise(F.sort_array(F.flatten(F.transform(firsts, number))))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint of column ``text``: up to 64 numbers, fewer for short texts.

    Null and empty texts share one fingerprint. Equal texts always have equal ones.
    """
    words, runs, firsts = f"{name}_words", f"{name}_runs", f"{name}_firsts"
    run = lambda word, place: F.xxhash64(word, F.get(words, place + 1), F.get(words, place + 2))
    hashed = F.transform(words, lambda word, place: run(word, place).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(_PLACE))))

    def first_place(value: Column, place: Column) -> Column:
        before = F.get(runs, place - 1)
        return F.when(before.isNull() | (F.shiftright(before, 24) != F.shiftright(value, 24)), place)

    def smallest_two(first: Column, place: Column) -> Column:
        before, second = F.get(runs, place - 1), F.get(runs, place + 1)
        second = F.when(_slot(second) == _slot(first), second)
        in_order = F.when(second.bitwiseAND(F.lit(_PLACE)) < first.bitwiseAND(F.lit(_PLACE)), F.xxhash64(F.shiftright(second, 24), F.shiftright(first, 24)))
        pair = F.coalesce(in_order, F.xxhash64(F.shiftright(first, 24), F.shiftright(second, 24)))
        number = (_slot(first) * 2**14 + pair.bitwiseAND(F.lit(2**14 - 1))).cast("int")
        return F.when(before.isNull() | (_slot(before) != _slot(first)), number)

    return (
        df.withColumn(words, F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"))
        .withColumn(runs, F.sort_array(hashed))
        .withColumn(firsts, F.array_compact(F.transform(runs, first_place)))
        .withColumn(runs, _numbered(runs, firsts))
        .withColumn(name, F.array_compact(F.transform(runs, smallest_two)))
        .drop(words, runs, firsts)
    )


def likeness(a: str, b: str) -> Column:
    """Share of the ranges filled in either fingerprint on which both agree (0 to 1)."""
    slots = lambda name: F.transform(name, lambda number: F.shiftright(number, 14))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(slots(a), slots(b)))


def as_text(fingerprint: str) -> Column:
    """The fingerprint as a string of five hexadecimal digits per number."""
    return F.array_join(F.transform(fingerprint, lambda number: F.lpad(F.lower(F.hex(number)), 5, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the document with the next ``doc_id``.

    The last document is followed by the first. Documents are dealt out by ranges of ids;
    every range also gets a copy of the first document after it, so that each range finds
    its successors alone. Null ids come first, repeated ids are ordered by text.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, -(-(int(high or 0) - int(low or 0) + 1) * RANGE_ROWS // max(1, rows)))
    part = F.coalesce(F.floor((F.col("doc_id") - F.lit(low)) / F.lit(width)), F.lit(-1)).cast("long")
    ranges = docs.select("doc_id").groupBy(part.alias("part")).agg(F.min("doc_id").alias("first_id"))
    order = Window.partitionBy().orderBy("part")
    last = F.max("part").over(Window.partitionBy())
    ranges = stored(ranges.select("part", "first_id", F.coalesce(F.lag("part").over(order), last).alias("before")), "id-ranges")

    seat = lambda part, copy: F.struct(F.col(part).alias("part"), F.lit(copy).alias("copy"))
    first = F.col("row.doc_id").eqNullSafe(F.col("first_id"))
    seats = F.when(first, F.array(seat("part", False), seat("before", True))).otherwise(F.array(seat("part", False)))
    following = Window.partitionBy("seat.part").orderBy("seat.copy", F.asc_nulls_first("row.doc_id"), "row.text")
    following_row = F.struct(*[F.col("row")[name].alias(name) for name in columns])
    return (
        docs.select(F.struct("*").alias("row"), part.alias("part")).join(ranges, "part").select("row", F.explode(seats).alias("seat"))
        .withColumn("next", F.lead(following_row).over(following)).where(~F.col("seat.copy")).select("row.*", "next")
    )


def half_edited(text: Column, following: Column) -> Column:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(following, half))
