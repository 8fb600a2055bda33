"""Document filtering by thresholds that follow each language's and source's own distribution.

Every document is measured once. The measures of each language and source are summed up in
quantile sketches; those of small groups are merged with the rest of their language, and of
small languages with everything. A document goes when a measure lies far from the median of
its group, compared with how far the middle half of the group lies from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from quarterlake.llm.id_marks import rows_without
from quarterlake.session import new_run_dir

_SPACE = " \t\n\x0b\x0c\r"
#: Measures that vary in clean prose and are bounded on both sides, and the least distance from the
#: median that counts, for groups whose documents are all alike.
PROSE = {"letters_per_word": 0.1, "new_word_share": 0.02, "log_words_per_line": 0.1}
#: Measures that grow with noise and are 0 in most prose, and how far above the median each may lie at least.
NOISE = {"symbol_share": 0.05, "duplicate_line_share": 0.3, "repeat_share": 0.15}
MEASURES = PROSE | NOISE


def _split_words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def measure(docs: DataFrame, window: int = 8, block: int = 50) -> DataFrame:
    """``docs`` with counts over the whole text; a null text counts as one without words.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_lines and
    n_dup_lines (lines with a word; those equal to an earlier one), n_repeat_words (words in
    ``window``-word runs that the text holds more than once), n_letters, n_new_words (words that
    their block of ``block`` words does not hold before; unlike the distinct words of the whole
    text, their share does not fall with its length).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    words = docs.withColumn("_words", _split_words(text)).withColumn("_lines", lines)
    words = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_letters": F.char_length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    new_words = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size("_hashes"), F.lit(1)), F.lit(block)), F.lit(0),
                            lambda a, i: a + F.size(F.array_distinct(F.slice("_hashes", i, block))))
    runs = F.when(F.size("_hashes") >= window, F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (window - 1)), lambda i: F.xxhash64(F.slice("_hashes", i, window))))
    hashed = words.withColumns({"_runs": runs, "n_new_words": new_words.cast("long")}).drop("_hashes")
    # Runs with their places, sorted: equal ones are neighbours.
    placed = hashed.withColumn("_sorted", F.when(
        F.size("_runs") > F.size(F.array_distinct("_runs")),
        F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_runs")
    run = lambda i: F.get("_sorted", i)["h"]
    repeated = placed.withColumn("_places", F.array_sort(F.transform(
        F.filter(F.transform("_sorted", lambda x, i: F.struct(
            x["i"].alias("i"), (x["h"].eqNullSafe(run(i - 1)) | x["h"].eqNullSafe(run(i + 1))).alias("again"))),
            lambda x: x["again"]), lambda x: x["i"]))).drop("_sorted")
    # Each repeated run covers ``window`` words, less where the next one begins earlier.
    covered = F.aggregate(F.transform("_places", lambda p, i: F.least(
        F.lit(window), F.coalesce(F.get("_places", i + 1) - p, F.lit(window)))), F.lit(0), lambda a, x: a + x)
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_places")


def base_failed() -> Column:
    """Too few words, or too many of them repeated, for any language and source."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    return {"letters_per_word": share("n_letters", "n_words"), "new_word_share": share("n_new_words", "n_words"),
            "log_words_per_line": F.coalesce(F.ln(F.try_divide("n_words", "n_lines")), F.lit(0.0)),
            "symbol_share": share("n_symbols", "word_chars"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")}


def thresholds(measured: DataFrame, spread: float = 8.0, least_documents: int = 200) -> DataFrame:
    """Per ``lang`` and ``source``: the lowest and highest value of each measure that is still usual.

    They lie ``spread`` times the distance to the nearer quartile from the median. Noise in up
    to a third of the documents can push one quartile away, or both a little, but the nearer
    one and the median stay among the values of the others. The quartiles come from mergeable
    sketches; groups of fewer than ``least_documents`` use those of their language or of all
    documents.
    """
    sketched = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(x).alias(x) for x in MEASURES])
    folder = new_run_dir(measured.sparkSession, "quality_sketches")
    sketched.write.parquet(folder)
    groups = measured.sparkSession.read.parquet(folder)
    merged = lambda level, *by: groups.groupBy(*by).agg(
        F.sum("n").alias(f"n_{level}"), *[F.kll_merge_agg_double(x).alias(f"{x}_{level}") for x in MEASURES])
    # One row for each group and language; both are far fewer than the documents.
    levels = (groups.withColumn("_lang", F.coalesce("lang", F.lit("")))
              .join(merged("lang", F.coalesce("lang", F.lit("")).alias("_lang")), "_lang")
              .withColumn("_all", F.lit(1)).join(merged("all", F.lit(1).alias("_all")), "_all"))

    def limits(name: str) -> list[Column]:
        sketch = (F.when(F.col("n") >= least_documents, F.col(name))
                  .when(F.col("n_lang") >= least_documents, F.col(f"{name}_lang")).otherwise(F.col(f"{name}_all")))
        lower, median, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        far = F.greatest(spread * F.least(median - lower, upper - median), F.lit(MEASURES[name]))
        return [(median - far).alias(f"{name}_low"), (median + far).alias(f"{name}_high")]

    return levels.select("lang", "source", *[c for x in MEASURES for c in limits(x)])


def _row_key() -> Column:
    """Tells rows apart even where ids are missing or repeated."""
    return F.xxhash64("doc_id", "lang", "source", "text")


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the counts of ``measure``, ``base_failed`` and ``kept`` for every row.

    Null languages and sources are groups like others. Repeated rows are judged alike.
    ``row_key`` identifies the row for ``good_documents``. Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "quality_measures")
    texts = docs.select("doc_id", "lang", "source", "text", _row_key().alias("row_key"))
    # The measures are written once, without the texts: the sketches and the verdict read them.
    measure(texts).withColumns({"base_failed": base_failed(), **_measures()}).drop("text").write.parquet(folder)
    measured = docs.sparkSession.read.parquet(folder)
    bounds = [f"{x}_{end}" for x in MEASURES for end in ("low", "high")]
    # Written, the limits have a known size: while they are small, Spark joins them without a shuffle.
    limits_folder = new_run_dir(docs.sparkSession, "quality_limits")
    thresholds(measured.where("not base_failed")).select(F.struct("lang", "source").alias("_limits_of"), *bounds).write.parquet(limits_folder)
    limits = docs.sparkSession.read.parquet(limits_folder)
    judged = measured.withColumn("_group", F.struct("lang", "source")).join(
        limits, F.col("_group").eqNullSafe(F.col("_limits_of")), "left")
    inside = [F.col(x) <= F.col(f"{x}_high") for x in MEASURES] + [F.col(x) >= F.col(f"{x}_low") for x in PROSE]
    usual = reduce(Column.__and__, [F.coalesce(x, F.lit(True)) for x in inside])
    return (judged.withColumn("kept", ~F.col("base_failed") & usual)
            .drop("_group", "_limits_of", *MEASURES, *bounds))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, all columns unchanged."""
    folder = new_run_dir(docs.sparkSession, "quality_rejects")
    judge(docs).where("not kept").select(F.col("row_key").alias("doc_id")).distinct().write.parquet(folder)
    return rows_without(docs, docs.sparkSession.read.parquet(folder), _row_key())
