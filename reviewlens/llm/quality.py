"""Document quality rules: in-document statistics, and lines that too many documents of a host repeat.

Everything here is native Spark. A document is one row; near copies of one document count once when a line's
documents are counted, so a page that was crawled many times does not condemn itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.runtime import fresh_path

SPACE_CHARS = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
SAMPLE = 64  # different words by which two texts are compared
# Share of common words from which two texts say the same. One changed word in a line of five leaves two thirds.
COPY_SHARE = 0.6


def split_words(text: Column) -> Column:
    """Words of a text: maximal runs of characters other than ASCII white space. Null gives no words."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACES))


def count_repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice in ``words``."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def starts(ordered: Column) -> Column:
        """Positions, ascending, of the windows that equal a neighbour in hash order."""
        same = F.filter(ordered, lambda x, i: (x.h == F.get(ordered, i - 1).h) | (x.h == F.get(ordered, i + 1).h))
        return F.sort_array(F.transform(same, lambda x: x.i))

    def bind(value: Column, use) -> Column:
        """Evaluate ``value`` once and hand it to ``use``."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    covered = F.aggregate(
        bind(F.sort_array(windows), starts),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a.n + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a.n)
    return F.coalesce(covered, F.lit(0)).cast("long")


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long) to each row."""
    body = F.coalesce(F.col(text), F.lit(""))
    full = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    statistics = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.when(body.rlike(f"[{SYMBOLS}]"), F.length(body) - F.length(F.translate(body, SYMBOLS, "")))
        .otherwise(0).cast("long").alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long").alias("n_dup_lines"),
        count_repeated_words(F.col("_words")).alias("n_repeat_words"))
    # Out of a one-row generator: a later filter on the statistics then sees their values, instead of being pushed
    # below, where it would split the text anew for every word.
    return (docs.withColumns({"_words": split_words(F.col(text)), "_full": full})
            .select(*docs.columns, F.inline(F.array(statistics))))


def normal_lines(text: Column) -> Column:
    """The lines of a text in lower case, with single spaces between words and none at the ends."""
    spaced = F.translate(F.lower(text), SPACE_CHARS.replace("\n", ""), " " * (len(SPACE_CHARS) - 1))
    return F.transform(F.split(F.when(spaced.contains("  "), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced), "\n"),
                       lambda x: F.btrim(x, F.lit(" ")))


def lines_of_hosts(lines: DataFrame) -> DataFrame:
    """One row per host with the array of its lines.

    A line in over a fixed share of a host's rows leaves room for few others, so the arrays stay short at any size:
    with a limit of 2%, at most 50 times the lines that a row has on average.
    """
    return lines.groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_frequent"))


def with_lines_met(docs: DataFrame, lines: DataFrame, text: str, host: str) -> DataFrame:
    """Add ``_lines``, the normal lines of each text, and ``_met``, the hashes of those that ``lines`` has for its host."""
    return (docs.join(lines_of_hosts(lines), F.xxhash64(host) == F.col("_host"), "left")
            .withColumn("_lines", F.when(F.col("_frequent").isNotNull(), normal_lines(F.col(text))))
            .withColumn("_met", F.array_intersect(F.transform("_lines", lambda x: F.xxhash64(x)), "_frequent")))


def near_copies(samples: DataFrame, root: str) -> DataFrame:
    """Map texts to the smallest text_hash among the near copies found for them; texts without one are left out.

    ``samples`` has text_hash (unique) and ``words``. Texts meet where their smallest word hashes agree, in any of eight
    classes of words. Each is compared with the first text it meets there, so the work grows with the number of texts
    however many copies one has.
    """
    spark = samples.sparkSession
    keys = samples.select("text_hash", F.explode(F.array(*[
        F.when(F.exists("words", lambda w: F.pmod(w, F.lit(8)) == i),
               F.xxhash64(F.lit(i), F.slice(F.filter("words", lambda w: F.pmod(w, F.lit(8)) == i), 1, 4)))
        for i in range(8)])).alias("key")).filter("key is not null")
    (keys.groupBy("key").agg(F.min("text_hash").alias("first"), F.count("*").alias("n")).filter("n > 1")
     .select("key", "first").write.parquet(f"{root}/firsts"))
    (keys.join(spark.read.parquet(f"{root}/firsts"), "key").filter("text_hash != first")
     .select("text_hash", "first").distinct().write.parquet(f"{root}/pairs"))
    union = F.slice(F.sort_array(F.array_union("words", "first_words")), 1, SAMPLE)
    shared = F.size(F.array_intersect(F.array_intersect("words", "first_words"), union))
    return (spark.read.parquet(f"{root}/pairs").join(samples, "text_hash")
            .join(samples.select(F.col("text_hash").alias("first"), F.col("words").alias("first_words")), "first")
            .filter(shared >= COPY_SHARE * F.size(union))
            .groupBy("text_hash").agg(F.min("first").alias("copy_of")))


def frequent_lines(docs: DataFrame, root: str, text: str, host: str, min_documents: int, max_share: float) -> DataFrame:
    """Lines carried by at least ``min_documents`` distinct documents and over ``max_share`` of their host's rows.

    Equal texts are one document. So are edited copies of a page: with the lines taken out that are frequent among
    different texts, what is left of them is nothing or mostly the same words. Pages that share a template, however
    long, differ in what is left.
    """
    spark = docs.sparkSession
    hosts = docs.groupBy(F.xxhash64(host).alias("host")).agg(F.count("*").alias("rows"))

    def frequent(carriers: DataFrame, document: str) -> DataFrame:
        return (carriers.groupBy("host", "line").agg(F.count_distinct(document).alias("documents"))
                .filter(F.col("documents") >= min_documents).join(hosts, "host")
                .filter(F.col("documents") > max_share * F.col("rows")).select("host", "line"))

    lines = docs.select(F.xxhash64(text).alias("text_hash"), F.xxhash64(host).alias("host"), F.explode(normal_lines(F.col(text))).alias("line"))
    (frequent(lines.filter("line != ''").withColumn("line", F.xxhash64("line")), "text_hash")
     .write.parquet(f"{root}/candidates"))
    own = F.filter("_lines", lambda x: ~F.array_contains("_met", F.xxhash64(x)) & (x != ""))
    words = F.array_distinct(F.flatten(F.transform(own, lambda x: F.transform(F.split(x, " "), lambda w: F.hash(w)))))
    (with_lines_met(docs, spark.read.parquet(f"{root}/candidates"), text, host).filter(F.size("_met") > 0)
     .select(F.xxhash64(text).alias("text_hash"), F.xxhash64(host).alias("host"), F.col("_met").alias("lines"),
             F.slice(F.sort_array(words), 1, SAMPLE).alias("words"))
     .groupBy("text_hash", "host").agg(F.first("lines").alias("lines"), F.first("words").alias("words"))
     .write.parquet(f"{root}/carriers"))
    carriers = spark.read.parquet(f"{root}/carriers")
    near_copies(carriers.filter(F.size("words") > 0).select("text_hash", "words").dropDuplicates(["text_hash"]), root).write.parquet(f"{root}/copies")
    document = F.when(F.size("words") > 0, F.coalesce("copy_of", "text_hash")).otherwise(0)
    return frequent(carriers.join(spark.read.parquet(f"{root}/copies"), "text_hash", "left")
                    .select("host", F.explode("lines").alias("line"), document.alias("document")), "document")


def apply_quality_rules(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 50,
                        max_repeat_percent: int = 50, min_documents: int = 10, max_share: float = 0.02,
                        min_left_share: float = 0.5) -> DataFrame:
    """Judge every document and remove the lines that too many documents of its host repeat.

    Returns the input rows and columns, with ``text`` cleared of the removed lines, followed by the text statistics
    (taken before removal), ``base_failed``, ``kept``, ``n_removed_lines`` and ``n_removed_words``. A document is
    rejected if it has fewer than ``min_words`` words, if repeated three-word windows cover more than
    ``max_repeat_percent`` of its words, or if removal leaves less than ``min_left_share`` of its words.

    Null and empty texts have no words and are rejected. Repeated rows get equal verdicts. A null host is a host of
    its own. Input columns that bear the name of a result column are replaced.
    """
    spark = docs.sparkSession
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "n_removed_lines", "n_removed_words"]
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added or c.startswith("_")])
    root = fresh_path(spark, "quality")
    # Written out so that Spark knows the size: a small table is broadcast, a large one joined by a shuffle.
    frequent_lines(docs, root, text, host, min_documents, max_share).write.parquet(f"{root}/frequent")
    met = with_lines_met(docs, spark.read.parquet(f"{root}/frequent"), text, host)
    removed = F.filter("_lines", lambda x: F.array_contains("_met", F.xxhash64(x)))
    left = F.filter(F.split(F.col(text), "\n"), lambda x, i: ~F.array_contains("_met", F.xxhash64(F.get("_lines", i))))
    judged = with_text_statistics(met.withColumn("_removed", F.when(F.size("_met") > 0, removed)).drop("_frequent", "_host"), text)
    gone = F.aggregate("_removed", F.lit(0), lambda n, x: n + F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (judged.withColumns({
                text: F.when(F.col("_removed").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")),
                "base_failed": failed,
                "n_removed_lines": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
                "n_removed_words": F.coalesce(gone, F.lit(0)).cast("long"),
            })
            .withColumn("kept", ~F.col("base_failed") & (
                F.col("n_words") - F.col("n_removed_words") >= min_left_share * F.col("n_words")))
            .select(*docs.columns, *added))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_quality_rules(docs).drop("text", "lang", "source", "n_chars")
