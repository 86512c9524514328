"""Near-copies of lines by a segment-partition edit join, in DataFrame functions only.

Of two lines within ``t`` edits, cut one into ``t + 1`` segments: at least one
segment appears unchanged in the other line, near the same place. Lines that share
one are compared by their edit distance. Where very many share one, as lines of a
template do, only those are compared that one or two edits, made where they part
from the others, turn into the same text. Lines too short for segments are found
by what is left after a few deletions.

Keys and characters of lines are far more rows than the stored lines they come from,
and stored lines of one template are far smaller than in memory. Joins of them ask for
a merge, since Spark would take them for small tables and send them to every worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Up to so many lines that share a segment are compared with each other. Finding where a line parts from
#: the others takes some rows for each of its characters, which pays only for larger groups.
CROWD = 200
#: Characters between two places of a line up to which its text is hashed anew.
BLOCK = 64


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _bit(x: Column, k: Column) -> Column:
    return F.call_function("shiftrightunsigned", x, k).bitwiseAND(1)


def _segments(lines: DataFrame, t: int) -> DataFrame:
    """``(line_id, n_chars, key)``: rows of which two lines within ``t`` edits have at least one key in common.

    A line holds ``t + 1`` segments of ``k`` characters. For one of them, ``i``, all
    edits are outside, at most ``i`` before it and ``t - i`` after it. Its place is
    counted from the nearer end of the line, so at most ``r = min(i, t - i)`` edits move it.
    Each line has the ``r + 1`` substrings that begin up to ``r`` characters further on,
    and two lines moved by up to ``r`` have one of those in common. ``k`` depends on the length, in steps
    so coarse that few lines are also keyed by the ``k`` of lines ``t`` characters shorter.
    """
    moves = [min(i, t - i) for i in range(t + 1)]

    def size(n: Column) -> Column:
        k = F.greatest(F.lit(1), F.floor((n - sum(moves)) / (t + 1)).cast("int"))
        step = F.call_function("shiftleft", F.lit(1), F.greatest(F.lit(0), F.floor(F.log2(k)).cast("int") - 2))
        return k - k % step

    def keys(n: Column, k: Column) -> Iterator[Column]:
        for i, most in enumerate(moves):
            for move in range(most + 1):
                start = k * i + sum(moves[:i]) + move if 2 * i <= t else n - k * (t + 1 - i) - sum(moves[i + 1:]) - move
                yield F.xxhash64(k, F.lit(i), F.substring("line", start + 1, k))

    n = F.col("n_chars")
    return (lines.select("line_id", "line", "n_chars", F.explode(F.array_distinct(F.array(size(n), size(n - t)))).alias("k"))
            .select("line_id", "n_chars", F.explode(F.array_distinct(F.array(*keys(n, F.col("k"))))).alias("key")))


def _turns(lines: DataFrame) -> DataFrame:
    """``(line_id, turns)``: where a line goes on in another way than most lines with the same start, or the same end.

    A turn has its ``side`` (0: from the start, 1: from the end), the ``place`` as the
    number of characters before it, and the character that ``most`` lines have there,
    empty if they end. Each turn at least halves the lines that share the way so far, so a line has few.
    """
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("line").alias("way")), F.struct(F.lit(1).alias("side"), F.reverse("line").alias("way")))
    blocks = (lines.select("line_id", F.explode(sides).alias("s")).select("line_id", "s.*")
              .select("*", F.explode(F.sequence(F.lit(0), F.floor(F.length("way") / BLOCK).cast("int"))).alias("block"))
              .select("line_id", "side", "block", F.xxhash64("side", F.substring("way", F.lit(1), F.col("block") * BLOCK)).alias("before"),
                      F.substring("way", F.col("block") * BLOCK + 1, F.lit(BLOCK + 1)).alias("part")))
    steps = (blocks.select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(BLOCK - 1), F.length("part")))).alias("i"))
             .select("line_id", "side", (F.col("block") * BLOCK + F.col("i")).alias("place"),
                     F.xxhash64("before", "block", F.substring("part", F.lit(1), F.col("i"))).alias("way"),
                     F.substring("part", F.col("i") + 1, F.lit(1)).alias("next")))
    forks = (steps.groupBy("way", "next").agg(F.count("*").alias("n")).groupBy("way")
             .agg(F.max(F.struct("n", "next")).alias("most"), F.count("*").alias("ways")).where("ways > 1").select("way", "most.next"))
    return (steps.hint("merge").join(forks.withColumnRenamed("next", "most"), "way").where("next != most")
            .groupBy("line_id").agg(F.collect_list(F.struct("side", "place", "most")).alias("turns")))


def _mended(lines: DataFrame) -> DataFrame:
    """``(line_id, n_chars, key)``: rows of which two lines within two edits have a key in common, and few others do.

    The first edit between two lines is where they part, seen from the start, and the
    last where they part, seen from the end. At least one of them turns there from the way of most
    lines. If the other doesn't, the one that turns is changed to have what most have;
    if both turn, both leave out what differs, and the key holds the place. So each
    line is keyed by its text as it is and as changed at its turns, at most one from either side.
    Two characters more or fewer in one place are a change from the start alone.
    """
    line, n = F.col("line"), F.col("n_chars")
    change = lambda text, at, place: F.struct(text.alias("text"), at.cast("int").alias("at"), place.cast("int").alias("place"))
    most = F.lit(-1)  # the place of changes to what most lines have

    def first(turn: Column) -> Column:
        p = turn["place"]
        start = F.substring(line, F.lit(1), p)
        other = F.concat(start, turn["most"])
        return F.array(change(other, p + 1, most), change(other, p, most), change(start, p + 1, most), change(start, p + 2, most),
                       change(F.concat(other, F.substring(line, p, F.lit(1))), p, most),
                       change(start, p, p), change(start, p + 1, p), change(start, p + 2, p))

    def last(turn: Column) -> Column:
        p, at = turn["place"], n - turn["place"]
        end = F.substring(line, at + 1, p)
        other = F.concat(turn["most"], end)
        return F.array(change(other, at - 1, most), change(other, at, most), change(end, at - 1, most), change(end, at, p), change(end, at - 1, p))

    def changes(side: int, unchanged: Column, of) -> Column:
        turns = F.filter(F.coalesce("turns", F.array().cast("array<struct<side:int,place:int,most:string>>")), lambda x: x["side"] == side)
        return F.explode(F.concat(F.array(unchanged), F.flatten(F.transform(turns, of))))

    return (lines.join(_turns(lines), "line_id", "left")
            .select("*", changes(0, change(F.lit(""), F.lit(0), most), first).alias("a"))
            .select("*", changes(1, change(F.lit(""), n, most), last).alias("b")).where("a.at <= b.at")
            .select("line_id", "n_chars", F.xxhash64("a.place", "b.place", F.concat(
                F.col("a.text"), F.substring(line, F.col("a.at") + 1, F.col("b.at") - F.col("a.at")), F.col("b.text"))).alias("key"))
            .distinct())


def _sharing(keyed: DataFrame, t: int) -> DataFrame:
    """``(a, b)``: pairs of lines with a key in common whose lengths differ by at most ``t``."""
    side = lambda name: keyed.select("key", F.col("line_id").alias(name), F.col("n_chars").alias(f"n_{name}"))
    return side("a").hint("merge").join(side("b"), "key").where((F.col("a") < F.col("b")) & (F.abs(F.col("n_a") - F.col("n_b")) <= t)).select("a", "b")


def _shared_segments(lines: DataFrame, t: int) -> DataFrame:
    """``(line_id, n_chars, key, sharing)``: keys of segments in several lines, and how many lines have each; rows of ``lines`` may repeat."""
    sharing = F.count("*").over(Window.partitionBy("key"))
    return stored(_segments(lines, t).distinct().withColumn("sharing", sharing).where("sharing > 1"), "line_segments")


def _long_pairs(shared: DataFrame, lines: DataFrame, t: int) -> DataFrame:
    """``(a, b)``: pairs of ``lines`` that share segments, among them all within ``t`` edits.

    Lines of one template share segments without being near-copies. Where more than
    ``CROWD`` lines share one, they are paired by what is left of them after two edits instead.
    """
    if t > 2:
        return _sharing(shared, t)
    crowded = lines.join(shared.where(F.col("sharing") > CROWD).select("line_id").distinct(), "line_id", "left_semi")
    return _sharing(shared.where(F.col("sharing") <= CROWD), t).union(_sharing(stored(_mended(stored(crowded, "crowded_lines")), "mended_lines"), t))


def _common_start(a: Column, b: Column, most: Column) -> Column:
    """How many characters two texts have in common at their start, up to ``most``: a search by halving steps."""
    steps = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.greatest(most, F.lit(1)))).cast("int")),
                        lambda i: F.call_function("shiftleft", F.lit(1), i))
    same = lambda p, step: F.substring(a, p + 1, step) == F.substring(b, p + 1, step)
    return F.aggregate(F.reverse(steps), F.lit(0),
                       lambda p, step: F.when((p + step <= most) & same(p, step), p + step).otherwise(p))


def differing_parts(a: Column, b: Column, t: int) -> Column:
    """``(a, b)`` without their common start and end, which cost no edits; over ``t`` characters of each stay."""
    spare = lambda x, y: F.greatest(F.least(F.length(x), F.length(y)) - (t + 1), F.lit(0))

    def cut(pair: Column) -> Column:
        return _let(_common_start(pair["a"], pair["b"], spare(pair["a"], pair["b"])), lambda n: F.struct(
            F.reverse(F.substring(pair["a"], n + 1, F.length(pair["a"]))).alias("a"),
            F.reverse(F.substring(pair["b"], n + 1, F.length(pair["b"]))).alias("b")))

    return _let(_let(F.struct(a.alias("a"), b.alias("b")), cut), cut)


def banded_edits(a: Column, b: Column, t: int) -> Column:
    """Edit distance of two arrays of characters if it is at most ``t``; else some number above ``t``.

    Bit ``k`` of a column's words stands for row ``column - t + k``, so ``2 t + 1``
    bits hold the band around the diagonal whatever the length. Both arrays need
    over ``t`` elements and lengths that differ by at most ``t``. The distance kept
    is that of the band's last row, at most ``2 t`` above any other in the column,
    so above ``3 t`` the rest is skipped.
    """
    full, top = (1 << (2 * t + 1)) - 1, 2 * t
    rows = F.size(a)
    word = lambda x: F.lit(x).cast("long")

    def column(state: Column, i: Column) -> Column:
        vp, vn, distance = state["vp"], state["vn"], state["distance"]
        same = reduce(Column.bitwiseOR, [
            F.when((i + (k - t) >= 0) & (F.get(a, i + (k - t)) == F.get(b, i)), word(1 << k)).otherwise(word(0))
            for k in range(2 * t + 1)])

        def after(d0: Column) -> Column:
            down = F.shiftrightunsigned(d0, 1)
            hp = vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(vp)).bitwiseAND(full))
            hn = d0.bitwiseAND(vp)
            last = rows - 1 - i + t  # bit of the last row, once the band has reached it
            step = F.when(last >= top, 1 - _bit(d0, F.lit(top))).otherwise(_bit(hp, last) - _bit(hn, last))
            return F.struct(hn.bitwiseOR(F.bitwise_not(down.bitwiseOR(hp)).bitwiseAND(full)).alias("vp"),
                            down.bitwiseAND(hp).alias("vn"), (distance + step).alias("distance"))

        return F.when(distance > 3 * t, state).otherwise(_let(same, lambda x: _let(
            (x.bitwiseAND(vp) + vp).bitwiseXOR(vp).bitwiseOR(x).bitwiseOR(vn).bitwiseAND(full), after)))

    begin = F.struct(word(full ^ ((1 << t) - 1)).alias("vp"), word(0).alias("vn"), word(t).alias("distance"))
    return F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), begin, column, lambda s: s["distance"])


def allowed_edits(n_chars: Column, t: int) -> Column:
    """Edits that two lines may differ by, the shorter of ``n_chars`` characters: ``e`` from ``(e + 1) ** 2`` on, at most ``t``."""
    return F.greatest(F.lit(0), F.least(F.lit(t), F.floor(F.sqrt(n_chars)).cast("int") - 1))


def _short_pairs(lines: DataFrame, min_chars: int, t: int) -> DataFrame:
    """``(a, b)``: pairs of lines, one under ``(t + 1) ** 2`` characters, that up to ``t - 1`` deletions in each make equal."""
    without_one = lambda x: F.transform(F.sequence(F.lit(1), F.length(x)), lambda i: F.concat(
        F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))))
    left = F.array("line")
    for _ in range(t - 1):
        left = F.array_distinct(F.concat(left, F.flatten(F.transform(left, without_one))))
    short = lines.where(F.col("n_chars").between(max(min_chars, 4), (t + 1) ** 2 + t - 2))
    keyed = lambda side: short.select(F.col("line_id").alias(side), F.explode(left).alias("left"))
    return keyed("a").hint("merge").join(keyed("b"), "left").where("a < b").select("a", "b")


def near_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 0) -> DataFrame:
    """One row per distinct line of ``docs(doc_id, text)``, with its copies and near-copies.

    - ``line_id``: hash of the line; ``doc_id``: the smallest id of a document that has it;
      ``copies``: how often it occurs; ``n_chars``: its length
    - ``n_links``: other distinct lines within ``max_edits`` edits, or fewer for short lines
    - ``near_copy``: one of those comes first, by ``doc_id`` and then ``line_id``, so a
      deduplicated corpus drops this line

    A few edits change what a short line says, so lines under ``(max_edits + 1) ** 2``
    characters may differ by fewer (``allowed_edits``). Lines under ``min_chars``
    characters are linked only to their exact copies. Null texts have no lines and
    blank lines are left out. Lines are told apart by their 64-bit hash. A line without any ``doc_id`` has a null one and
    comes last.
    """
    found = (docs.select(F.col("doc_id").cast("long"), F.explode(F.split(F.col("text").cast("string"), "\n")).alias("line"))
             .where("trim(line) != ''").select("doc_id", "line", F.xxhash64("line").alias("line_id"), F.length("line").alias("n_chars")))
    lines = found.groupBy("line_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("n_chars").alias("n_chars"))
    shared = _shared_segments(found.where(F.col("n_chars") >= max(min_chars, (max_edits + 1) ** 2)), max_edits)
    # only lines that can have near-copies are carried along with their text
    texts = (found.groupBy("line_id").agg(F.min("doc_id").alias("doc_id"), F.min("line").alias("line"))
             .withColumn("n_chars", F.length("line")))
    sharers = stored(shared.select("line_id").distinct(), "sharing_lines").withColumn("shares", F.lit(True))
    some = stored(texts.join(sharers, "line_id", "left")
                  .where(F.col("shares") | (F.col("n_chars") < (max_edits + 1) ** 2 + max_edits)).drop("shares"), "lines")
    pairs = _long_pairs(shared, some, max_edits)
    if max_edits > 1 and min_chars < (max_edits + 1) ** 2:
        pairs = pairs.union(_short_pairs(some, min_chars, max_edits))
    side = lambda name: some.select(F.col("line_id").alias(name), F.col("line").alias(f"line_{name}"), F.col("doc_id").alias(f"doc_{name}"))
    allowed = allowed_edits(F.least(F.length("line_a"), F.length("line_b")), max_edits)
    links = (pairs.distinct().join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b")
             .where(F.levenshtein("line_a", "line_b", max_edits).between(F.lit(0), allowed)))
    order = lambda side: F.struct(F.col(f"doc_{side}").isNull(), F.col(f"doc_{side}"), F.col(side))
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("line_id"), (order("b") < order("a")).alias("later")),
        F.struct(F.col("b").alias("line_id"), (order("a") < order("b")).alias("later")))).alias("e")).select("e.*")
    counts = ends.groupBy("line_id").agg(F.count("*").alias("n_links"), F.max("later").alias("near_copy"))
    return (lines.select("line_id", "doc_id", "copies", "n_chars").join(counts, "line_id", "left")
            .select("line_id", "doc_id", "copies", "n_chars", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("near_copy", F.lit(False)).alias("near_copy")))
