"""Dropping repeated lines of a corpus, up to small edits, with DataFrame functions only.

Lines are split into one segment more than edits are allowed, so two similar lines share a whole segment.
Each line is indexed by substrings, under a width that its length gives: its own segments, and what stands at
the places to which edits can have moved them. Only lines that meet under such a key are compared: first by the
counts of their letters, then by their edit distance. Longer lines may differ in more places, so each band of
lengths has its own number of edits and segments.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barwatch.session import new_run_dir

# The least characters of a line and the edits allowed from there on; five change a word of usual length.
# Shorter lines must be equal.
BANDS = ((24, 1), (48, 3), (60, 5))
FILTER_WORDS = 1 << 20  # the most rows of a broadcast bit filter, about 40 MB
FREQUENT = 10_000  # lines that make up more than this part of the corpus are compared once
LETTERS = "etaoinshrdlucmwfgypbvkz "  # their counts tell most lines apart before the edit distance is taken
SHORT = 1000  # characters up to which levenshtein is faster, as its time grows with the square of the length


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two arrays of characters are at most ``edits`` insertions, deletions or replacements apart.

    For each number of edits a word holds one bit per diagonal of the band: whether the part of ``a`` read
    so far can be turned into the part of ``b`` that ends on that diagonal.
    """
    bit = lambda d: 1 << (d + edits)
    start = [sum(bit(d) for d in range(e + 1)) for e in range(edits + 1)]
    names = [f"r{e}" for e in range(edits + 1)]

    def match(i: Column) -> Column:
        hits = [F.when(F.get(a, i) == F.get(b, i + d), F.lit(bit(d))).otherwise(F.lit(0)) for d in range(-edits, edits + 1)]
        return reduce(lambda x, y: x.bitwiseOR(y), hits)

    def following(state: Column, hits: Column) -> Column:
        rows = [state["r0"].bitwiseAND(hits)]
        for e in range(1, edits + 1):
            before = state[f"r{e - 1}"]
            moved = before.bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(rows[-1], 1))
            rows.append(state[f"r{e}"].bitwiseAND(hits).bitwiseOR(moved).bitwiseAND(F.lit((1 << (2 * edits + 1)) - 1)))
        return F.struct(*(r.alias(n) for r, n in zip(rows, names, strict=True)))

    def advance(state: Column, i: Column) -> Column:
        # Once more edits are needed on every diagonal, no bit is left, and the rest needn't be read.
        found = F.transform(F.array(match(i)), lambda hits: following(state, hits))
        return F.when(state[names[-1]] == 0, state).otherwise(F.get(found, F.lit(0)))

    first = F.struct(*(F.lit(v).alias(n) for v, n in zip(start, names, strict=True)))
    last = F.aggregate(F.transform(a, lambda _, i: i), first, advance, lambda s: s[names[-1]])
    gap = F.size(b) - F.size(a)
    return (F.abs(gap) <= edits) & (F.pmod(F.floor(last / F.pow(F.lit(2), gap + edits)), F.lit(2)) == 1)


def without_common_start(pair: Column) -> Column:
    """Texts a and b without the start that they share, reversed. That changes no edit distance."""
    a, b = pair["a"], pair["b"]

    def grow(same: Column, step: Column) -> Column:
        fits = same + step <= F.least(F.char_length(a), F.char_length(b))
        return F.when(fits & (F.substr(a, same + 1, step) == F.substr(b, same + 1, step)), same + step).otherwise(same)

    same = F.aggregate(F.array(*[F.lit(1 << n) for n in reversed(range(20))]), F.lit(0), grow)
    rest = lambda text, n: F.reverse(F.substr(text, n + 1, F.char_length(text)))
    return F.get(F.transform(F.array(same), lambda n: F.struct(rest(a, n).alias("a"), rest(b, n).alias("b"))), F.lit(0))


def segment_widths(size: Column, bands: tuple[tuple[int, int], ...]) -> Column:
    """The (edits, width) of the segments that a line of a length is cut into.

    The shorter of two similar lines decides the band and the width, so lines just above a limit are also cut as
    shorter ones are. Widths follow the length cut to its three leading bits: similar lines mostly have the same.
    """
    found = []
    for n, (least, edits) in enumerate(bands):
        most = bands[n + 1][0] - 1 if n + 1 < len(bands) else 2**31 - 1 - edits
        for shorter in (F.least(size, F.lit(most)), F.greatest(size - edits, F.lit(least))):
            # Steps are wider than the edits, so that no third width lies between the two.
            step = F.greatest(F.pow(F.lit(2), F.length(F.bin(shorter)) - 3).cast("int"), F.lit(1 << edits.bit_length()))
            width = F.floor(F.greatest(shorter - shorter % step, F.lit(least)) / (edits + 1)).cast("int")
            found.append(F.when(size.between(least, most + edits), F.struct(F.lit(edits).alias("edits"), width.alias("width"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def segment_places(bands: tuple[tuple[int, int], ...]) -> list[Row]:
    """Where to look for each segment: segments from the start or the end of a line, and how far they may have moved.

    Similar lines have an unchanged segment with as many edits before it as there are segments before it, and the
    other edits after it. So segments of the first half move little from the start, and the others from the end.
    Of a segment that may move by ``reach``, every line offers the part without its last ``reach`` characters at each
    of the ``reach`` + 1 places within it. Whichever way it moved, the first place of one line is a place of the other.
    """
    found = []
    for edits in sorted({edits for _, edits in bands}):
        for part in range(edits + 1):
            from_end = 0 if 2 * part <= edits else edits + 1 - part
            reach = min(part, edits - part)
            found += [Row(allowed=edits, part=part, from_end=from_end, reach=reach, shift=shift) for shift in range(reach + 1)]
    return found


def keyed(lines: DataFrame, bands: tuple[tuple[int, int], ...]) -> DataFrame:
    """The digest of each line with the keys of its segments: hashes of the edits, width, number and content.

    Lines are cut as UTF-32, where a place is found without reading what stands before it. Places are rows of a
    constant array and not columns, so that the hashing is compiled.
    """
    places = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in place.asDict().items()]) for place in segment_places(bands)])
    codes = lines.select("high", F.encode("line", "UTF-32").alias("codes")).withColumn("size", (F.length("codes") / 4).cast("int"))
    cut = codes.select("*", F.inline(segment_widths(F.col("size"), bands))).select("*", F.inline(places)).where("allowed = edits")
    start = F.expr("if(from_end = 0, part * width, size - from_end * width) + shift")
    content = F.substr("codes", 4 * start + 1, 4 * (F.col("width") - F.col("reach")))
    return cut.select("high", F.xxhash64("edits", "width", "part", content).alias("key"))


def letter_marks(line: Column) -> list[Column]:
    """The counts of LETTERS in a line, eight to a number, as bytes that differ in one bit for each step between counts.

    Counting on fills a byte with ones from below and then empties it likewise, so counts far apart may look closer.
    """
    found = []
    for n in range(0, len(LETTERS), 8):
        # Letters are single bytes, and bytes needn't be counted, unlike characters.
        counts = [F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit(""))) for letter in LETTERS[n : n + 8]]
        marks = [F.shiftright(F.call_function("shiftleft", F.lit(255), count % 16), 8).bitwiseAND(F.lit(255)).cast("long") for count in counts]
        found.append(reduce(lambda x, y: x.bitwiseOR(y), (F.shiftleft(mark, 8 * place) for place, mark in enumerate(marks))))
    return found


def by_band(size: Column, bands: tuple[tuple[int, int], ...], value: Callable[[int], Column]) -> Column:
    """What ``value`` gives for the edits that are allowed at a length."""
    found = value(bands[0][1])
    for shortest, edits in bands[1:]:
        found = F.when(size >= shortest, value(edits)).otherwise(found)
    return found


def split_lines(documents: DataFrame) -> DataFrame:
    """Every line that isn't blank with its place in corpus order and a 128-bit digest."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("number", "line")).where("trim(line) != ''")
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(10**10).cast("decimal(11,0)") + F.col("number")
    return lines.select("doc_id", "number", "line", place.cast("decimal(38,0)").alias("place"), F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"))


def perhaps_among(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """The rows whose hash in ``column`` may be one of ``members``; none that is one gets lost.

    Hashes set bits in a filter of fixed size, so that most other rows needn't be shuffled for the exact join that
    follows. With some hundred million members most bits are set, and all rows pass.
    """
    word = F.pmod(column, F.lit(FILTER_WORDS)).alias("word")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, 58) as int))")
    words = members.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(words), "word").where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def without_frequent_copies(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Lines without the later copies of very frequent ones, so that no line fills the tasks of its keys.

    Lines that make up more than a 10,000th of the corpus are 10,000 at most, which bounds the broadcast.
    """
    total = firsts.agg(F.sum("copies")).first()[0] or 0
    frequent = firsts.where(F.col("copies") * FREQUENT > total).select("high", "low", F.col("place").alias("first"))
    return lines.join(F.broadcast(frequent), ["high", "low"], "left").where("first is null or first = place").drop("first")


def lines_that_meet(lines: DataFrame, bands: tuple[tuple[int, int], ...]) -> DataFrame:
    """The keys that different lines share, with the digests of these lines: columns key and high.

    Similar lines mostly share several keys. Of keys with the same lines only one is kept.
    """
    keys = keyed(lines, bands).repartition("key")
    shared = keys.groupBy("key").agg(F.min("high").alias("least"), F.max("high").alias("most")).where("least < most").select("key")
    # Members are few beside all lines. Stored, their size is known before the texts are joined.
    stored = f"{new_run_dir(lines.sparkSession, 'lines')}/members"
    keys.join(shared.hint("shuffle_hash"), "key").distinct().write.parquet(stored)
    members = lines.sparkSession.read.parquet(stored)
    groups = members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("high").alias("x"), F.bit_xor(F.xxhash64("high")).alias("y"))
    return members.join(groups.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key"), "key")


def edited_copies(lines: DataFrame, firsts: DataFrame, bands: tuple[tuple[int, int], ...]) -> DataFrame:
    """Digests of the lines that are within the allowed edits of a different line that comes earlier."""
    size = F.char_length("line")
    long = without_frequent_copies(lines.where(size >= bands[0][0]), firsts)
    stored = f"{new_run_dir(lines.sparkSession, 'lines')}/meetings"
    lines_that_meet(long, bands).write.parquet(stored)
    members = lines.sparkSession.read.parquet(stored)
    marks = [mark.alias(f"marks_{n}") for n, mark in enumerate(letter_marks(F.col("line")))]
    texts = (
        perhaps_among(long, members, "high")
        .join(members.groupBy("high").agg(F.collect_set("key").alias("keys")), "high")
        .groupBy("high", "low")
        .agg(F.min("place").alias("place"), F.first("line").alias("line"), F.first("keys").alias("keys"))
        .select("high", "low", "place", "line", "keys", size.alias("size"), *marks)
    )
    here = members.join(texts, "high").select("key", *texts.columns)
    later, earlier = here.alias("later"), here.alias("earlier")
    shorter = F.least("later.size", "earlier.size")
    # An edit changes one count and the length, or two counts.
    apart = reduce(add, (F.bit_count(F.col(f"later.marks_{n}").bitwiseXOR(F.col(f"earlier.marks_{n}"))) for n in range(len(marks))))
    apart += F.abs(F.col("later.size") - F.col("earlier.size"))
    # What lies between the first and the last difference is short in most similar lines.
    whole = F.array(F.struct(F.col("later.line").alias("a"), F.col("earlier.line").alias("b")))
    between = F.transform(F.transform(whole, without_common_start), without_common_start)
    chars = lambda text: F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))

    def near(pair: Column, edits: int) -> Column:
        a, b = pair["a"], pair["b"]
        split = F.array(F.struct(chars(a).alias("a"), chars(b).alias("b")))
        return F.when(F.char_length(a) <= SHORT, F.levenshtein(a, b, edits) >= 0).otherwise(F.exists(split, lambda s: within_edits(s["a"], s["b"], edits)))

    close = F.exists(between, lambda pair: by_band(shorter, bands, lambda edits: near(pair, edits)))
    # Lines may meet under several keys, but are compared under the least one only.
    once = F.array_min(F.array_intersect("later.keys", "earlier.keys")) == F.col("later.key")
    similar = F.when(apart > by_band(shorter, bands, lambda edits: F.lit(2 * edits)), False).when(once, close).otherwise(False)
    # Both sides read the same columns in the same order, so that Spark shuffles their common table once.
    other = (F.col("later.high") != F.col("earlier.high")) | (F.col("later.low") != F.col("earlier.low"))
    pairs = (F.col("later.key") == F.col("earlier.key")) & (F.col("earlier.place") < F.col("later.place")) & other & similar
    return later.join(earlier, pairs, "left_semi").select("high", "low").distinct()


def deduplicated(documents: DataFrame, bands: tuple[tuple[int, int], ...] = BANDS) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus.

    Corpus order is by doc_id and line. A line goes if it equals an earlier one, or if it is at most as
    many character edits from an earlier one as ``bands`` allows at the length of the shorter of the two. Its
    rows are the least length and the edits from there on, both rising. Blank lines stay.
    The columns are those of ``documents`` with the remaining text and n_chars (if there), and n_lines and
    n_dropped. Documents stay even if no line is left; their text is then empty. A null text stays null.
    doc_id must be unique.
    """
    lines = split_lines(documents)
    thin = lines.select("doc_id", "number", "place", "high", "low")
    stored = f"{new_run_dir(documents.sparkSession, 'lines')}/firsts"
    thin.groupBy("high", "low").agg(F.min("place").alias("place"), F.count("*").alias("copies")).write.parquet(stored)
    firsts = documents.sparkSession.read.parquet(stored)
    edited = edited_copies(lines, firsts, bands).withColumn("edited", F.lit(True))
    first = firsts.join(edited, ["high", "low"], "left").select("high", "low", F.when(F.col("edited").isNull(), F.col("place")).alias("kept"))
    gone = thin.join(first, ["high", "low"]).where(~F.col("place").eqNullSafe(F.col("kept")))
    drops = gone.groupBy("doc_id").agg(F.collect_list("number").alias("_drops"))
    parts, count = F.split("text", "\n", -1), F.coalesce(F.size("_drops"), F.lit(0))
    left = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("_drops", i)), "\n")
    joined = documents.join(drops, "doc_id", "left")
    out = joined.withColumns({"n_lines": F.coalesce(F.size(parts), F.lit(0)).cast("long"), "n_dropped": F.greatest(count, F.lit(0)).cast("long")})
    out = out.withColumn("text", F.when(F.col("_drops").isNull(), F.col("text")).otherwise(left)).drop("_drops")
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast("long"))
    return out.select(*documents.columns, "n_lines", "n_dropped")
