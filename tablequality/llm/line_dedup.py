"""Remove repeated and nearly repeated lines across documents, keeping one occurrence of each.

A line counts as its words: runs of letters and digits, with A-Z as a-z. One without
any counts as its signs. Equal lines meet by hash, however short. The others are near if
a tenth of the words of the longer one, at most, is edited. Each line is cut into
segments, at least one more than the edits allowed, both from its beginning and from its
end. So an edited line still has a segment in common with the original, in the same
place, and lines that share one meet in a bucket.

Most segments stand in one line only and are dropped where they are first gathered. All
lines of a small bucket meet each other. Those of a large one first meet its
most frequent line and one picked at random, which connects most groups of variants. Then
every two of its lines that are still in different groups meet. Lengths and parities of
words drop most pairs at once, and an edit distance in words confirms the others. Every
group of connected lines keeps its first occurrence, by document id and then line number.

All of it is DataFrame functions, so no text leaves the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.llm.graph import connected_components
from tablequality.sources.store import materialize

#: Lines in a bucket up to which all of them meet at once.
SMALL_BUCKET = 32
#: Lines of a large bucket that meet all its others in one group.
BLOCK = 2048
#: Most words in a segment.
WIDEST = 8
#: A filter has two to this power of cells at most, with 64 bits each.
CELL_BITS = 18
_ASCII_SIGNS = r"\p{ASCII}&&\P{Alnum}"
#: Scripts from U+0800 on mostly write no spaces; U+2000 to U+303F are signs.
_WORD_EACH = r"[\x{800}-\x{1FFF}\x{3040}-\x{10FFFF}]"


def _row_key(id_col: Column, text: Column) -> Column:
    return F.xxhash64(id_col, text)


def _plain_words(line: Column) -> Column:
    """The words of a line with one space between them.

    Characters from U+0800 on are a word each. A line of ASCII characters alone needs one quick replacement only.
    """
    apart = F.regexp_replace(F.translate(line, ascii_uppercase, ascii_lowercase), _WORD_EACH, " $0 ")
    return F.trim(F.when(_is_ascii(line), F.regexp_replace(F.lower(line), f"[{_ASCII_SIGNS}]+", " "))
                  .otherwise(F.regexp_replace(apart, rf"[[{_ASCII_SIGNS}]\x{{2000}}-\x{{303F}}]+", " ")))


def _is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def _codes(plain: Column) -> Column:
    """Two bytes for each word: one of the 27,000 characters from U+3400 in UTF-16, picked by the word's hash."""
    code = lambda word: F.hex(F.pmod(F.hash(word), F.lit(27000)) + 0x3400)
    return F.unhex(F.array_join(F.transform(F.split(plain, " "), code), ""))


def _once(column: Column) -> Column:
    """The column, for a ``select`` that computes it once: later filters are moved below a plain column and compute it again."""
    return F.explode_outer(F.array(column))


def line_hashes(docs: DataFrame, min_words: int) -> DataFrame:
    """``id, row, pos, line, words, codes`` for every line of at least ``min_words`` words of ``id, text``.

    ``row`` names a document and ``line`` the words of a line, both as hashes. ``codes`` has two bytes for each word. The
    signs of a line without words count as one word.
    """
    raw = docs.select("id", _row_key(F.col("id"), F.col("text")).alias("row"), F.posexplode_outer(F.split("text", "\n")).alias("pos", "raw"))
    lines = raw.select("id", "row", F.col("pos").cast("long").alias("pos"), "raw", _once(_plain_words(F.col("raw"))).alias("plain"))
    signs = F.when(_is_ascii(F.col("raw")) & F.lit(min_words <= 1), F.trim(F.regexp_replace("raw", r"[ \t\x0B\f\r]+", " ")))
    lines = lines.where((F.col("plain") != "") | (signs != ""))
    line = F.xxhash64(F.when(F.col("plain") != "", F.col("plain")).otherwise(signs)).alias("line")
    coded = lines.select("id", "row", "pos", line, _once(_codes(F.col("plain"))).alias("codes"))
    words = F.shiftright(F.octet_length("codes"), 1).cast("long").alias("words")
    return coded.select("id", "row", "pos", "line", words, "codes").where(F.col("words") >= min_words)


def segment_width(words: Column, similarity: float) -> Column:
    """Words in a segment of a line: 0 if it may not be edited, else ``WIDEST`` at most.

    One more segment than edits fits into the shortest line with as many edits. Longer lines have no narrower segments.
    """
    edits = _edits(similarity, words)
    shortest = F.floor(edits * 1000 / max(1000 - round(1000 * similarity), 1))
    return F.least(F.floor(shortest / (edits + 1)), F.lit(WIDEST)).cast("int")


def line_segments(lines: DataFrame, similarity: float) -> DataFrame:
    """``bucket, line``: the hash of each segment of the lines that may be edited.

    A longer line may have wider segments, so each line also has those of the longest one that is near it.
    """
    longest = F.floor(F.col("words") / max(similarity, 0.5))
    widths = F.array_distinct(F.array(segment_width(F.col("words"), similarity), segment_width(longest, similarity)))
    cut = lines.select("line", "words", "codes", _once(widths).alias("widths")).select("line", "words", "codes", F.explode("widths").alias("width"))
    # Even numbers count segments from the beginning of the line, odd ones from its end.
    hashes = F.expr("""transform(sequence(0, 2 * cast(words div width as int) - 1), i -> xxhash64(substring(codes,
        cast(2 * if(i % 2 = 0, i div 2 * width, words - (i div 2 + 1) * width) as int) + 1, 2 * width), i, width))""")
    return cut.where("width > 0 and words >= width").select(F.explode_outer(hashes).alias("bucket"), "line")


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - CELL_BITS)


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))


def maybe_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and few others.

    The keys are hashes. They set bits in a filter of bounded size, which Spark sends to all tasks, so that the rows stay
    where they are.
    """
    cells = wanted.groupBy(_cell(F.col(key)).alias("cell")).agg(F.bit_or(_bit(F.col(key))).alias("bits"))
    found = rows.join(F.broadcast(cells), _cell(F.col(key)) == F.col("cell"))
    return found.where(F.col("bits").bitwiseAND(_bit(F.col(key))) != 0).select(*rows.columns)


def shared_segments(lines: DataFrame, similarity: float) -> DataFrame:
    """``bucket, line, n``: the lines with a segment that another line has too, and how often each stands in the table.

    A few segments of one line only are among them.
    """
    each = line_segments(lines, similarity)
    shared = each.groupBy("bucket").agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least < most")
    return maybe_among(each, "bucket", materialize(shared.select("bucket"), "shared-segments")).groupBy("bucket", "line").agg(F.count("*").alias("n"))


def word_parities(text: Column) -> Column:
    """Whether the number of characters, each of them a word, is odd in each of 64 classes."""
    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), lambda odd, c: odd.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c).bitwiseAND(63))))


def _edits(similarity: float, words: Column) -> Column:
    """The most edits between lines of which the longer has so many words, in whole numbers."""
    return F.floor(F.lit(1000 - round(1000 * similarity)) * words / 1000).cast("int")


def _maybe_near(similarity: float, x: Column, y: Column) -> Column:
    """Whether two lines can be near, by their words and parities; an edit changes the parity of two classes at most."""
    most = _edits(similarity, F.greatest(x["words"], y["words"]))
    return (F.abs(x["words"] - y["words"]) <= most) & (F.bit_count(x["parity"].bitwiseXOR(y["parity"])) <= 2 * most)


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct()


def proposed_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Different pairs ``a, b`` that may be near: all of each small bucket, and each line of a large one with two others.

    These are the most frequent line of the bucket and one picked by a hash.
    """
    line, x, y = F.struct("line", "words", "parity"), F.col("x"), F.col("y")
    # Most lines are alone in their bucket. Sizes tell before anything else is asked of it.
    sizes = members.groupBy("bucket").agg(F.count("*").alias("lines"))
    small, large = (members.join(sizes.where(size).select("bucket"), "bucket")
                    for size in (F.col("lines").between(2, SMALL_BUCKET), F.col("lines") > SMALL_BUCKET))
    # Named after the join, the columns of both sides come from one shuffle.
    side = lambda name: F.struct(f"{name}.line", f"{name}.words", f"{name}.parity").alias(name)
    every = small.alias("x").join(members.alias("y"), F.expr("x.bucket = y.bucket and x.line < y.line"))
    every = every.select(side("x"), side("y")).where(_maybe_near(similarity, x, y))
    others = large.groupBy("bucket").agg(
        F.max_by(line, F.struct("n", "line")).alias("first"), F.min_by(line, F.xxhash64("bucket", "line")).alias("second"))
    # Most lines of a large bucket are like neither, so they are compared before any pair becomes a row.
    near = F.filter(F.array("first", "second"), lambda other: (other["line"] != x["line"]) & _maybe_near(similarity, x, other))
    some = large.select("bucket", line.alias("x")).join(others, "bucket").select("x", F.explode(near).alias("y"))
    return _pairs(every.union(some))


def pairs_between_groups(members: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a, b`` of large buckets that may be near and are in different groups of ``line, component``.

    The lines outside the largest group of a bucket are dealt into blocks, and each block meets the whole bucket.
    """
    large = members.groupBy("bucket").agg(F.count("*").alias("lines")).where(F.col("lines") > SMALL_BUCKET)
    known = members.join(large, "bucket").join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    sizes = known.groupBy("bucket", "lines", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("bucket", "lines").agg(F.max(F.struct("size", "component")).alias("most")).where("most.size < lines")
    blocks = F.ceil((F.col("lines") - F.col("most.size")) / BLOCK)
    placed = known.drop("lines").join(largest.select("bucket", F.col("most.component").alias("largest"), blocks.alias("blocks")), "bucket")
    line = F.struct("line", "words", "parity", "component", (F.col("component") != F.col("largest")).alias("outside"))
    outside = placed.select("bucket", F.pmod(F.xxhash64("line"), "blocks").alias("block"), line.alias("x")).where("x.outside")
    whole = placed.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), line.alias("y"))
    met = outside.join(whole, ["bucket", "block"]).where("x.component != y.component and (x.line < y.line or not y.outside)")
    return _pairs(met.where(_maybe_near(similarity, F.col("x"), F.col("y"))))


def near_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """``line, words, parity, text`` for every line of ``members``.

    ``text`` has one character for each word, so an edit distance counts words and long lines stay cheap.
    """
    wanted = materialize(members.select("line").distinct(), "near-places")
    found = maybe_among(lines.select("line", "words", "codes"), "line", wanted).join(wanted, "line", "left_semi").dropDuplicates(["line"])
    coded = found.select("line", "words", _once(F.decode("codes", "UTF-16BE")).alias("text"))
    return coded.select("line", "words", word_parities(F.col("text")).alias("parity"), "text")


def confirmed(pairs: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of lines that differ by edits of at most ``1 - similarity`` of the longer one's words."""
    # The distances are the work here, so the few pairs are dealt out evenly.
    both = pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism * 4, "a", "b")
    texts = known.select("line", "text")
    both = both.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    both = both.withColumn("most", _edits(similarity, F.greatest(F.length("x"), F.length("y"))))
    # Most others differ in very few words, and a distance costs in proportion to its limit.
    return both.where("levenshtein(x, y, most div 10) >= 0 or levenshtein(x, y, most) >= 0").select("a", "b")


def near_groups(lines: DataFrame, similarity: float) -> DataFrame:
    """``line, component`` for every line that is nearly equal to another one."""
    def grouped(links: DataFrame) -> DataFrame:
        return materialize(connected_components(links).withColumnRenamed("node", "line"), "line-groups")

    found = materialize(shared_segments(lines, similarity), "segments")
    known = materialize(near_lines(lines, found), "near-lines")
    members = materialize(found.join(known.select("line", "words", "parity"), "line"), "segments")
    links = materialize(confirmed(proposed_pairs(members, similarity), known, similarity), "line-links")
    groups = grouped(links)
    large = members.groupBy("bucket").agg(F.count("*").alias("lines")).where(F.col("lines") > SMALL_BUCKET)
    large = materialize(members.join(large.select("bucket"), "bucket"), "large-buckets")
    more = materialize(confirmed(pairs_between_groups(large, groups, similarity), known, similarity), "line-links")
    return groups if more.isEmpty() else grouped(links.union(more))


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 1, similarity: float = 0.9
) -> DataFrame:
    """``row, lines``: for each document with lines to remove, their numbers in order, from 0.

    ``row`` is ``xxhash64`` of id and text.
    """
    slim = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    lines = materialize(line_hashes(slim, min_words), "lines")
    groups = near_groups(lines, similarity)
    # Most lines stand once and resemble no other; they need no place.
    again = lines.groupBy("line").agg(F.count("*").alias("n")).join(groups, "line", "left").where("n > 1 or component is not null")
    named = again.select("line", F.coalesce("component", "line").alias("component"))
    copies = materialize(lines.select("id", "row", "pos", "line").join(named, "line").drop("line"), "line-copies")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "pos", "row")
    extra = copies.join(copies.groupBy("component").agg(F.min(place).alias("kept")), "component")
    extra = extra.where((F.col("row") != F.col("kept.row")) | (F.col("pos") != F.col("kept.pos")))
    return extra.groupBy("row").agg(F.sort_array(F.collect_set(F.col("pos").cast("int"))).alias("lines"))


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str = "removed_lines",
    min_words: int = 1,
    similarity: float = 0.9,
) -> DataFrame:
    """``docs`` with repeated lines cut from its texts, and the number of lines cut in ``removed_col``.

    Blank lines and those of fewer than ``min_words`` words stay. Null and empty texts are left as they are. Rows that agree in id and
    text count as one document and are treated alike; a null id sorts last. Other columns pass through.
    """
    repeated = repeated_lines(docs, id_col, text_col, min_words, similarity)
    text = F.col(f"`{text_col}`").cast("string")
    # Numbered columns cannot clash with those of the repeated lines.
    numbered = docs.select(_row_key(F.col(f"`{id_col}`"), text).alias("row"), F.split(text, "\n").alias("parts"),
                           *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "lines"), lambda i: F.get("parts", i))
    new = {text_col: F.array_join(F.when(F.col("lines").isNull(), F.col("parts")).otherwise(left), "\n"),
           removed_col: F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))}
    kept = {c: new.get(c, F.col(f"c{i}")) for i, c in enumerate(docs.columns)}
    return numbered.join(repeated, "row", "left").select(*[column.alias(c) for c, column in (kept | new).items()])
