"""Lines that repeat across a corpus, also with a few characters changed, in Spark expressions only.

How many edits two lines may be apart grows with the length of the shorter one, up to ``EDITS``.
Lines within some edits of each other have an equal segment when one of them is cut into one segment more than that.
Each line is indexed by its own segments and looked up by the substrings that could be a segment of a line of the same
length or a little shorter; where such a substring may start depends on both lengths and on the segment.

Lines that meet under a key are compared with the first line of that key only, so a common phrase costs one comparison for each
line. Then lines meet each other only where a key still holds lines of several groups. Where two lines meet, it is first
compared which characters each has an odd number of, before and after some places, so most lines that share a segment but
differ in a word are told apart at once. What is left is compared by a banded edit distance that keeps all cells of a row
in a few bits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.session import run_folder

EDITS = 2
#: A line may differ by one edit for each so many characters it has: in a short one, a few edits make another line.
CHARACTERS_PER_EDIT = 10
#: The copies of a line are spread over so many tasks where they learn which is the first.
SPREAD = 8
#: So many line ids, about 40 MB, are sent to all tasks at most; beyond that, lines are dealt out by id.
MOST_SENT = 1_000_000
#: Odd characters are compared before and after each multiple of this place.
CUT = 64


def _segment(length: Column, k: int, edits: int) -> tuple[Column, Column]:
    """Start, from 0, and length of the k-th segment of a line of this length; the last ones are the longer ones."""
    short, longer = F.floor(length / (edits + 1)).cast("int"), length % (edits + 1)
    before = F.greatest(longer - (edits + 1 - k), F.lit(0))
    return short * k + before, short + F.when(longer >= edits + 1 - k, 1).otherwise(0)


def segment_keys(line: Column, length: Column, edits: int = EDITS) -> Column:
    """One key for each segment of the line, given its number of characters."""
    cut = [(k, *_segment(length, k, edits)) for k in range(edits + 1)]
    return F.array(*[F.xxhash64(length, F.lit(k), F.substr(line, start + 1, size)) for k, start, size in cut])


def probe_keys(line: Column, length: Column, edits: int = EDITS) -> Column:
    """The keys under which lines of this length or up to ``edits`` characters less may be found.

    If segment k is the first that is equal, at most k edits stand before it and the others behind it, which bounds how far
    it can have moved.
    """
    keys = []
    for less in range(edits + 1):
        for k in range(edits + 1):
            start, size = _segment(length - less, k, edits)
            for moved in range(max(-k, less - (edits - k)), min(k, less + (edits - k)) + 1):
                keys.append(F.when(start + moved >= 0, F.xxhash64(length - less, F.lit(k), F.substr(line, start + moved + 1, size))))
    return F.array_compact(F.array(*keys))


def keys_by_length(keys: Callable[[Column, Column, int], Column], line: Column, length: Column, edits: int = EDITS, longer: bool = False) -> Column:
    """The keys for as many edits as the length allows; ``longer`` also takes the keys of lines that are shorter by those edits."""
    none = F.array().cast("array<bigint>")
    found = [none]
    for e in range(1, edits + 1):
        fits = length >= e * CHARACTERS_PER_EDIT
        if e < edits:
            fits &= length < (e + 1) * CHARACTERS_PER_EDIT + (e if longer else 0)
        found.append(F.when(fits, keys(line, length, e)).otherwise(none))
    return F.concat(*found)


def odd_characters(line: Column) -> Column:
    """A bit for each of 64 classes of characters, set where the line has an odd number of them.

    An edit replaces one character at most, so it changes two bits at most.
    """
    bit = lambda character: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(character))
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, character: bits.bitwiseXOR(bit(character)))


def odd_before(line: Column) -> Column:
    """The :func:`odd_characters` of what stands before each cut, from the first, which has nothing before it, to the whole line."""
    cuts = F.sequence(F.lit(1), F.ceil(F.char_length(line) / CUT).cast("int"))
    parts = F.when(F.char_length(line) > 0, F.transform(cuts, lambda k: odd_characters(F.substr(line, (k - 1) * CUT + 1, F.lit(CUT))))).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(parts, F.array(F.lit(0).cast("long")), lambda done, part: F.concat(done, F.array(F.element_at(done, -1).bitwiseXOR(part))))


def may_be_near(left: Column, right: Column, edits: Column) -> Column:
    """Whether two lines can be within so many edits, given their :func:`odd_before`.

    An edit changes two bits at most on its side of a cut. If it moves the characters behind it, one of them crosses the cut,
    which changes one more bit on the other side.
    """
    total = F.element_at(left, -1).bitwiseXOR(F.element_at(right, -1))
    at_cuts = F.zip_with(left, right, Column.bitwiseXOR)
    fits = lambda before: F.coalesce(F.bit_count(before) + F.bit_count(before.bitwiseXOR(total)) <= 3 * edits, F.lit(True))
    return (F.bit_count(total) <= 2 * edits) & F.forall(at_cuts, fits)


def within_edits(left: Column, right: Column, edits: int = EDITS) -> Column:
    """Whether the edit distance of two texts is at most ``edits``.

    Bit d of word e tells whether the characters read so far of ``left``, and d - ``edits`` more of ``right``, are e edits apart at
    most. A character of ``left`` moves all words on with a few shifts.
    """
    names, width = [f"e{e}" for e in range(edits + 1)], 2 * edits + 1
    start = F.struct(*[F.lit(((1 << (e + 1)) - 1) << edits).alias(name) for e, name in enumerate(names)])
    # Character by character, with those of the other text that may stand against it.
    a, b = F.split(left, ""), F.split(right, "")
    gap = lambda n: F.array(*[F.lit("")] * n)
    moved = [F.concat(gap(edits - d), b) if d < edits else F.slice(b, d - edits + 1, F.greatest(F.size(b) - d + edits, F.lit(0))) for d in range(width)]
    rows = F.slice(F.arrays_zip(a.alias("own"), *[m.alias(f"d{d}") for d, m in enumerate(moved)]), 1, F.char_length(left))

    def read(state: Column, row: Column) -> Column:
        same = reduce(Column.bitwiseOR, [F.when(row[f"d{d}"] == row.own, 1 << d).otherwise(0) for d in range(width)])
        found = [state["e0"].bitwiseAND(same)]
        for fewer, name in zip(names, names[1:]):
            shifted = state[fewer].bitwiseOR(F.shiftright(state[fewer], 1)).bitwiseOR(F.shiftleft(found[-1], 1))
            found.append(state[name].bitwiseAND(same).bitwiseOR(shifted).bitwiseAND(F.lit((1 << width) - 1)))
        return F.struct(*[w.alias(n) for w, n in zip(found, names)])

    last = F.char_length(right) - F.char_length(left) + edits
    end = F.aggregate(rows, start, read, lambda state: state[names[-1]])
    ends_there = F.call_function("shiftright", end, F.greatest(last, F.lit(0))).bitwiseAND(F.lit(1)) == 1
    return last.between(0, 2 * edits) & ends_there


def near_line_groups(texts: DataFrame, edits: int, folder: str) -> DataFrame:
    """The group, ``component``, of each line that is near another, for distinct lines: id, line, length."""
    spark = texts.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keys = lambda of, longer: F.explode(keys_by_length(of, F.col("line"), F.col("length"), edits, longer)).alias("key")
    # Every line is also looked up by its own segments, so the first line of a key meets all others there.
    firsts = texts.select("id", keys(segment_keys, False)).groupBy("key").agg(F.min("id").alias("first"))
    met = stored(firsts.join(texts.select("id", keys(probe_keys, True)), "key").where("first <> id"), "met")
    some = stored(met.select("id").union(met.select("first")).distinct(), "some")
    few = some.count() <= MOST_SENT
    sides = stored(texts.join(F.broadcast(some) if few else some, "id").withColumn("odd", odd_before(F.col("line"))), "sides")

    def side(name: str) -> DataFrame:
        return sides.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("line", "length", "odd")])

    allowed = F.least(F.floor(F.least("length_a", "length_b") / CHARACTERS_PER_EDIT), F.lit(edits)).cast("int")
    exactly = reduce(lambda rest, e: F.when(allowed == e, within_edits(F.col("line_a"), F.col("line_b"), e)).otherwise(rest), range(1, edits + 1), F.lit(False))
    near = may_be_near(F.col("odd_a"), F.col("odd_b"), allowed) & exactly

    to_first = met.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(to_first.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b"), "to-first")
    groups = stored(connected_components(links), "groups")

    # The other members of a key meet where they are of several groups; the join itself compares them, so it writes links only.
    grouped = side("a").join(groups.select(F.col("id").alias("a"), "component"), "a", "left").withColumn("group_a", F.coalesce("component", "a")).drop("component")
    members = met.select("key", F.col("id").alias("a")).distinct()
    placed = stored(members.join(grouped.select("a", "group_a"), "a"), "members")
    several = placed.groupBy("key").agg(F.min("group_a").alias("low"), F.max("group_a").alias("high")).where("low < high").select("key")
    left = placed.join(several, "key").join(grouped.drop("group_a"), "a")
    right = left.select("key", *[F.col(f"{c}a").alias(f"{c}b") for c in ("", "line_", "length_", "odd_", "group_")])
    apart = (left.key == right.key) & (F.col("group_a") < F.col("group_b")) & near
    between = stored(left.join(right, apart).select("a", "b").distinct(), "between")
    return connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(between))


def _marked_lines(documents: DataFrame, edits: int, id_column: str, text_column: str) -> DataFrame:
    """Every line of every document: doc_id, line_no, id (a hash of the line), and ``repeat`` where an earlier line is equal or near."""
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "lines")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    lines = documents.select(F.col(f"`{id_column}`").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    long = lines.where(F.char_length("line") >= CHARACTERS_PER_EDIT).select("line", F.xxhash64("line").alias("id")).distinct()
    texts = stored(long.select("id", "line", F.char_length("line").alias("length")), "texts")
    groups = near_line_groups(texts, edits, folder)

    full = F.trim(F.translate("line", "\t\r\f\v", "    ")) != ""
    placed = stored(lines.select("doc_id", "line_no", F.when(full, F.xxhash64("line")).alias("id")), "places")
    grouped = placed.join(groups, "id", "left").select("doc_id", "line_no", "id", F.coalesce("component", "id").alias("group"))
    place = F.struct("doc_id", "line_no")
    firsts = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    spread = firsts.select("group", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    dealt = grouped.withColumn("part", F.pmod(F.xxhash64("doc_id", "line_no"), F.lit(SPREAD)).cast("int"))
    repeat = F.struct("line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"))
    later = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(place)
    return dealt.join(spread, ["group", "part"], "left").select("doc_id", "line_no", "id", F.when(later, repeat).alias("repeat"))


def repeated_lines(documents: DataFrame, edits: int = EDITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document id: its lines, and ``repeats``, those that an earlier line is equal or near to.

    Two lines are near if they are at most ``edits`` edits apart, and at most one for every ten characters of the shorter one;
    lines of less than ten characters must be equal. Lines near each other form a group, also by way of others. The first line of a group, by document id (null first) and
    place, stays; each other one is listed with its number, from 0, and the document and number of the first. Lines
    without a character but white space never repeat. A null text has no line with a character; rows that share an id count as one document.
    """
    marked = _marked_lines(documents, edits, id_column, text_column)
    return marked.groupBy("doc_id").agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list("repeat")).alias("repeats"))


def drop_repeated_lines(documents: DataFrame, edits: int = EDITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the lines that :func:`repeated_lines` lists; every row and all other columns stay.

    Of rows that share an id, each loses the listed lines that it has itself. A text without repeated lines, null
    too, stays as it is, and one whose lines are all repeated becomes empty.
    """
    line = F.struct("line_no", "id")
    marked = _marked_lines(documents, edits, id_column, text_column).where("repeat IS NOT NULL")
    repeats = marked.groupBy(F.col("doc_id").alias("_repeats_in")).agg(F.collect_set(line).alias("_repeats"))
    listed = lambda text, k: F.array_contains(F.col("_repeats"), F.struct(k.alias("line_no"), F.xxhash64(text).alias("id")))
    text = F.col(f"`{text_column}`")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda x, k: ~listed(x, k)), "\n")
    joined = documents.join(repeats, F.col(f"`{id_column}`").eqNullSafe(F.col("_repeats_in")), "left")
    return joined.withColumn(text_column, F.when(F.col("_repeats").isNull(), text).otherwise(rest)).select(*[F.col(f"`{c}`") for c in documents.columns])
