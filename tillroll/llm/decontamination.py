"""Documents that leak benchmark items, verbatim or with other numbers and names.

Texts are reduced to templates: numbers, units and names (runs of capitalised
words) become typed placeholders, punctuation and case go.  A second template
keeps the names as words, so that a copy in other letter case, where names cannot
be told from other words, is found as well.  Documents and items meet where
windows of ``WINDOW_WORDS`` template words are equal.  A document that holds
``COVERAGE`` of an item's windows by either template is a candidate, and its slots
are then checked: a value of the item must stand for one and the same value, as it
does when a question was re-parameterised.  Windows that contradict that, and
windows of mostly placeholders whose values differ, do not count.  The check is made
over the whole document and over each stretch of it that is as long as the item, as
a document may hold several copies with different values.

Items of fewer words than a window are found where a whole line or sentence of a
document has the same words.

Everything runs as DataFrame expressions.  Null and empty texts and empty tables hold
nothing; texts may be of any length.  Items with a null item_id are left out.  Repeated items and repeated rows give the
same findings once.  Extra columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table, small_enough, stored

WINDOW_WORDS = 5
COVERAGE = 0.8
# A window needs so many plain words for its slots to take other values.
PLAIN_WORDS = 3
NUMBER, UNIT, NAME = "<0>", "<1>", "<2>"
UNITS = "km|cm|mm|m|mi|ft|in|kg|mg|g|lb|lbs|oz|l|ml|s|ms|min|h|hr|hrs|kb|mb|gb|tb|hz|khz|mhz|ghz|w|kw|v|°c|°f|c|f|%|€|\\$|£"
# Stands before a slot's value where values are kept.
_VALUE = "\x02"
_PUNCTUATION = ".,;:!?\"'()[]{}«»“”„’…"


def _slots(text: Column, pattern: str, kind: str, values: bool) -> Column:
    """The text with placeholders of a kind for all matches, after the matches themselves if ``values``."""
    return F.regexp_replace(text, pattern, (_VALUE + "$0" if values else "") + kind)


def _measures(text: Column, values: bool = False) -> Column:
    """The text with placeholders for numbers and units."""
    text = _slots(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER, values)
    return _slots(text, rf"(?i)(?<=<0> ?)(?:{UNITS})(?![\p{{L}}0-9])", UNIT, values)


def _names(text: Column, values: bool = False) -> Column:
    """The text with one placeholder for each run of capitalised words."""
    text = _slots(text, rf"(?<![\p{{L}}{_VALUE}])\p{{Lu}}\p{{L}}*+(?:\s+\p{{Lu}}\p{{L}}*+)*+", NAME, values)
    return F.regexp_replace(text, rf"\s+(?=[\p{{L}}\s]*+{NAME})", "_") if values else text


def _words(text: Column) -> Column:
    """Words between white space without punctuation, in lower case; words of punctuation only are empty."""
    return F.split(F.translate(F.lower(text), "\t\n\x0b\x0c\r" + _PUNCTUATION, " " * 5), " ")


def _windows(words: Column, of) -> Column:
    """``of`` applied to every run of ``WINDOW_WORDS`` words; null without any."""
    last = F.size(words) - WINDOW_WORDS + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: of(F.slice(words, i, WINDOW_WORDS))))


def template_windows(rows: DataFrame, *keys: str) -> DataFrame:
    """Distinct rows (keys, w): hashes of the windows of each row's two templates."""
    texts = rows.select(*keys, _measures(F.col("text")).alias("plain"))
    texts = texts.select(*keys, "plain", _names(F.col("plain")).alias("named"))
    hashes = texts.select(*keys, *(F.transform(F.filter(_words(F.col(c)), lambda w: w != ""), lambda w: F.xxhash64(w)).alias(c) for c in ("plain", "named")))
    # The last places have no whole window; hashes of fewer words equal none of an item's.
    windows = lambda c: F.transform(c, lambda h, i: F.xxhash64(h, *(F.get(F.col(c), i + k) for k in range(1, WINDOW_WORDS))))
    return hashes.select(*keys, F.explode(F.array_union(windows("plain"), windows("named"))).alias("w"))


def _filled(part: Column) -> Column:
    """A window's hash and the words that stand in its slots, '' for plain words."""
    return F.struct(
        F.xxhash64(*(F.xxhash64(F.get(part, k)["t"]) for k in range(WINDOW_WORDS))).alias("w"),
        F.transform(part, lambda p: F.when(p["t"].contains("<"), p["v"]).otherwise("")).alias("values"))


def filled_windows(rows: DataFrame, side: str, *keys: str) -> DataFrame:
    """Rows (keys, names, ``side``_at, w, ``side``): the windows of each template, their places and the words in the slots.

    ``names`` tells whether the template has placeholders for names.
    """
    text = _measures(F.col("text"), values=True)
    texts = rows.select(*keys, F.explode(F.create_map(F.lit(True), _names(text, values=True), F.lit(False), text)).alias("names", "text"))
    template = F.regexp_replace("text", rf"{_VALUE}[^<]*+", "")
    pairs = texts.select(*keys, "names", F.filter(
        F.arrays_zip(_words(template).alias("t"), _words(F.col("text")).alias("v")), lambda p: p["t"] != "").alias("pairs"))
    found = pairs.select(*keys, "names", F.posexplode(_windows(F.col("pairs"), _filled)).alias(f"{side}_at", "x"))
    return found.select(*keys, "names", f"{side}_at", F.col("x.w").alias("w"), F.col("x.values").alias(side))


def _by_stretch(held: DataFrame, lengths: DataFrame) -> DataFrame:
    """``held`` once for the whole document and twice for stretches of the item's length, with columns grid and stretch.

    The windows of one copy lie at the same distance from the item's windows, or
    nearly so if words were added or left out.  The second grid of stretches is
    shifted by half a length, so that one of the two has a copy whole and alone.
    """
    start = (F.col("held_at") - F.col("asked_at")) / F.col("n_words")
    stretches = F.array(F.lit(0).cast("bigint"), F.floor(start), F.floor(start + 0.5))
    return held.join(small_enough(lengths), ["item_id", "names"]).select(
        "text_hash", "item_id", "names", "w", "asked", "held", F.posexplode(stretches).alias("grid", "stretch"))


def _covered(found: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows of ``found`` with n windows of an item's template, if they are enough of it; n becomes coverage."""
    rated = found.join(small_enough(sizes), ["item_id", "names"]).withColumn("coverage", F.col("n") / F.col("n_windows"))
    return rated.where(F.col("coverage") >= COVERAGE).drop("n", "n_windows")


def _short_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, item_id): lines and sentences with the words of an item that is shorter than a window."""
    joined = lambda text: F.array_join(F.filter(_words(text), lambda w: w != ""), " ")
    short = items.select("item_id", joined(F.col("text")).alias("line")).where(F.size(F.split("line", " ")) < WINDOW_WORDS).where("line <> ''")
    short = stored(short, "decontamination")
    parts = F.explode(F.array_union(F.split("text", r"[\n\r]+"), F.split("text", r"[\n\r.!?]+")))
    lines = docs.where(F.lit(short.limit(1).count() > 0)).select("doc_id", "text_hash", parts.alias("part"))
    return lines.select("doc_id", "text_hash", joined(F.col("part")).alias("line")).join(small_enough(short), "line").drop("line").distinct()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, item_id, coverage): the items that documents hold, and the share of their windows found."""
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    asked = stored(filled_windows(items, "asked", "item_id"), "decontamination")
    known = asked.select("item_id", "names", "w").distinct()
    sizes = known.groupBy("item_id", "names").agg(F.count("*").alias("n_windows"))
    lengths = asked.groupBy("item_id", "names").agg((F.max("asked_at") + WINDOW_WORDS).alias("n_words"))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    met = template_windows(docs, "doc_id", "text_hash").join(small_enough(known), "w")
    candidates = met.groupBy("doc_id", "text_hash", "item_id", "names").agg(F.count_distinct("w").alias("n"))
    candidates = stored(_covered(candidates, sizes).drop("coverage"), "decontamination")

    # Equal texts hold the same items, so each text is checked once.
    wanted = candidates.select("text_hash", "item_id", "names").distinct()
    suspects = docs.join(small_enough(wanted.select("text_hash").distinct()), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    held = filled_windows(suspects, "held", "text_hash").join(small_enough(asked), ["names", "w"])
    held = held.join(small_enough(wanted), ["text_hash", "item_id", "names"], "left_semi")
    held = stored(_by_stretch(held, lengths).distinct(), "decontamination")

    place = ["text_hash", "item_id", "names", "grid", "stretch"]
    slots = held.select(*place, F.explode(F.arrays_zip("asked", "held")).alias("s")).where("s.asked <> ''").groupBy(*place, "s.asked", "s.held").agg(F.count("*").alias("n"))
    usual = slots.groupBy(*place, "asked").agg(F.max(F.struct("n", (F.col("asked") == F.col("held")).alias("same"), "held"))["held"].alias("stands_for"))
    usual = usual.groupBy(*place).agg(F.map_from_entries(F.collect_list(F.struct("asked", "stands_for"))).alias("usual"))
    plain = F.size(F.filter("asked", lambda v: v == ""))
    consistent = F.forall(F.arrays_zip("asked", "held"), lambda s: (s["asked"] == "") | (F.col("usual")[s["asked"]] == s["held"]))
    counted = held.join(usual, place, "left").where((F.col("asked") == F.col("held")) | (plain >= PLAIN_WORDS) & consistent)
    leaks = _covered(counted.groupBy(*place).agg(F.count_distinct("w").alias("n")), sizes)
    leaks = leaks.groupBy("text_hash", "item_id").agg(F.max("coverage").alias("coverage"))
    found = candidates.select("doc_id", "text_hash", "item_id").distinct().join(leaks, ["text_hash", "item_id"])
    short = _short_leaks(docs, items).withColumn("coverage", F.lit(1.0))
    return found.select("doc_id", "text_hash", "item_id", "coverage").union(short.select("doc_id", "text_hash", "item_id", "coverage"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("_leak_id"), F.col("text_hash").alias("_leak_hash")).distinct()
    leaks = small_enough(stored(leaks, "decontamination"))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leak_id"]) & (F.xxhash64(docs["text"]) == leaks["_leak_hash"]), "left_anti")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document: one row per document and item."""
    leaks = benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))
