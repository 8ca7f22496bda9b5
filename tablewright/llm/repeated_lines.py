"""Lines that repeat across documents, word for word or as instances of a template.

Templates are the leaves of a tree of fixed depth: first the number of words, then the leading
words, each of which may be a wildcard, then the rest.  A line is cut into stretches of words and filed,
once for each stretch, in the leaf that has wildcards there.  So lines that differ in one
stretch meet, whichever it is.  Words with digits are always wildcards.  A line goes to
the template that most texts hold; one without a template stands for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import with_value, written

STRETCHES = 5
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese are written without spaces; two characters count as a word.
UNSPACED = r"([\u0e00-\u109f\u1780-\u17ff\u3040-\u9fff]{1,2})"
# Words with digits and words without letters.
VARIABLE = r"(?<!\S)(?:[^\s\d]*+\d\S*|[^\s\p{L}]++(?!\S))"
# White space other than single spaces between words.
WIDE = r"[\t\r\f\x0b]|  |^ | $"
# How much better a template has to be attested than a line repeated word for word.
TEMPLATE_EVIDENCE = 5


def _stretch(place: Column, words: Column, fixed: Column) -> Column:
    return F.struct(F.xxhash64(place, words).alias("hash"), fixed.alias("fixed"))


def _joined(stretches: Column) -> Column:
    """The stretches as one, whose hash is the exclusive or of theirs."""
    nothing = F.struct(F.lit(0).cast("long").alias("hash"), F.lit(0).alias("fixed"))
    return F.aggregate(stretches, nothing, lambda a, b: F.struct(a["hash"].bitwiseXOR(b["hash"]).alias("hash"), (a["fixed"] + b["fixed"]).alias("fixed")))


def line_templates(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """Per line that is not blank: ``id``, ``text`` (hash of the whole text), ``line``, ``kind`` (hash of the line), ``weight``, ``halves``.

    ``weight`` is the number of words, ``min_words`` at most.  ``halves`` has the hash of each
    half of the line and the templates that leave that half as it is: their ``key`` and how
    many words they have ``fixed``, which is more than two thirds of the line.
    A line without templates is its own half and key.
    """
    lines = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.posexplode(F.split(text_col, "\n")).alias("line", "content")
    )
    lines = lines.where(F.col("content").rlike(r"\S"))
    lines = lines.withColumn("content", F.when(F.col("content").rlike(WIDE), F.trim(F.regexp_replace("content", r"\s+", " "))).otherwise(F.col("content")))
    spaced = F.trim(F.regexp_replace("content", UNSPACED, "$1 "))
    lines = lines.select("id", "text", "line", F.xxhash64("content").alias("kind"), spaced.alias("spaced"))
    # Most lines have no such words, which is quicker to see than to replace them.
    varying = F.col("spaced").rlike("[0-9]") | F.concat(F.lit(" "), "spaced").rlike(r" \P{L}")
    words = F.split(F.when(varying, F.regexp_replace("spaced", VARIABLE, "0")).otherwise(F.col("spaced")), " ")
    lines = lines.select("id", "text", "line", "kind", words.alias("words"))
    size = F.size("words")
    ends = [F.floor(size * i / STRETCHES).cast("int") for i in range(STRETCHES + 1)]
    parts = [F.slice("words", a + 1, b - a) for a, b in zip(ends, ends[1:])]
    several = F.array(*(_stretch(F.lit(i), part, F.size(F.array_remove(part, "0"))) for i, part in enumerate(parts)))
    single = F.transform("words", lambda word, i: _stretch(i, word, (word != "0").cast("int")))
    first, second = F.get("words", F.lit(0)), F.get("words", F.lit(1))
    branches = F.array(*(F.xxhash64(size, a, b) for a in (first, F.lit("*")) for b in (second, F.lit("*"))))
    lines = lines.select(
        "id", "text", "line", "kind", size.alias("size"), branches.alias("branches"), F.when(size < 2 * STRETCHES, single).otherwise(several).alias("stretches")
    )
    size, middle = F.col("size"), F.floor(F.size("stretches") / 2).cast("int")
    lines = lines.withColumns({"whole": _joined(F.col("stretches")), "first": _joined(F.slice("stretches", 1, middle))})

    # A stretch of a long line holds both leading words or none, one of a short line is a single word.
    def leaf(stretch: Column, place: Column) -> Column:
        branch = F.when(place > 1, 0).when(size >= 2 * STRETCHES, F.when(place == 0, 3).otherwise(0)).otherwise(2 - place)
        # Taking a stretch out of the whole leaves the hash of all the others.
        rest = F.col("whole.hash").bitwiseXOR(stretch["hash"])
        return F.struct(F.xxhash64(F.get("branches", branch), rest).alias("key"), (F.col("whole.fixed") - stretch["fixed"]).alias("fixed"))

    templates = F.transform("stretches", leaf)

    def half(value: Column, changed: Column) -> Column:
        return F.struct(value.alias("half"), F.filter(changed, lambda t: t["fixed"] * 3 > size * 2).alias("templates"))

    lines = lines.withColumn("templates", templates)
    halves = F.array(
        half(F.col("first.hash"), F.slice("templates", middle + 1, F.size("templates"))),
        half(F.col("first.hash").bitwiseXOR(F.col("whole.hash")), F.slice("templates", 1, middle)),
    )
    halves = F.when(size > 3, F.filter(halves, lambda h: F.size(h["templates"]) > 0))
    itself = F.struct(F.col("kind").alias("half"), F.array(F.struct(F.col("kind").alias("key"), F.lit(0).alias("fixed"))).alias("templates"))
    lines = lines.select("id", "text", "line", "kind", F.least(size, F.lit(min_words)).alias("weight"), halves.alias("halves"))
    return lines.withColumn("halves", F.when(F.size("halves") > 0, F.col("halves")).otherwise(F.array(itself)))


def repeated_line_places(lines: DataFrame, min_documents: int, min_words: int) -> DataFrame:
    """``id``, ``text`` and the numbers of its ``lines`` that stand in other documents first."""
    evidence = min_documents * min_words
    # Most halves stand in one text only and go no further.
    halves = lines.select("id", "text", "line", "kind", "weight", F.inline("halves"))
    shared = halves.groupBy("half").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high")
    filed = halves.join(shared, "half", "left_semi").select("id", "text", "line", "kind", "weight", F.inline("templates"))
    filed = written(filed, "shared-lines")
    held = filed.where("fixed > 0").groupBy("key", "text").agg(F.min("fixed").alias("fixed"))
    held = held.groupBy("key").agg(F.count("*").alias("texts"), F.min("fixed").alias("fixed"))
    held = held.where((F.col("texts") > min_documents) & (F.col("texts") * F.col("fixed") >= TEMPLATE_EVIDENCE * evidence))
    best = filed.select("kind", "key").distinct().join(held, "key").groupBy("kind").agg(F.max(F.struct("texts", "key"))["key"].alias("template"))
    kinds = filed.groupBy("kind", "text").agg(F.min("id").alias("id"), F.min("weight").alias("weight"))
    kinds = kinds.groupBy("kind").agg(F.count("*").alias("texts"), F.min(F.struct("id", "text")).alias("first"), F.min("weight").alias("weight"))
    recurring = (F.col("texts") >= min_documents) & (F.col("texts") * F.col("weight") >= evidence)
    kinds = kinds.join(best, "kind", "left").where(F.col("template").isNotNull() | recurring)
    kinds = written(kinds.select("kind", "first", F.coalesce("template", "kind").alias("template")), "repeated-lines")
    keepers = kinds.groupBy("template").agg(F.min("first")["text"].alias("keeper"))
    repeated = kinds.join(keepers, "template").select("kind", "keeper")
    places = filed.select("id", "text", "line", "kind").join(repeated, "kind").where("text != keeper")
    return places.groupBy("id", "text").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines that recur in ``min_documents`` or more different texts.

    The text with the smallest id keeps them, so no content leaves the corpus, and so do
    its exact copies, which count as one text.  Lines of fewer than ``min_words`` words stand in
    several texts by chance and need as many times more of them as they are shorter.

    Lines that differ in numbers and one more stretch of words are instances of a
    template if the rest makes up more than two thirds of them.  What varies may be content,
    so more texts have to hold a template, and the more the fewer words it has fixed.

    Blank lines stay.  Every row is returned, with all its columns; a text may end up empty.
    Null texts stay null, rows with a null id count like others.
    """
    lines = written(line_templates(docs, min_words, id_col, text_col), "line-templates")
    places = repeated_line_places(lines, min_documents, min_words)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("hash"))
    joined = rows.join(places, F.col("doc").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text")), "left")

    def staying(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lines")
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    cut = with_value(F.split(joined["row"][text_col], "\n"), staying)
    text = F.when(F.col("lines").isNull(), joined["row"][text_col]).otherwise(cut)
    return joined.select(*(text.alias(c) if c == text_col else joined["row"][c].alias(c) for c in docs.columns))
