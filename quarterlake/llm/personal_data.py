"""Spans of personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict formats are taken as they are. Looser candidates, such as phone numbers without a
country code or spelt-out addresses, are voted on by labelers that look at format,
gazetteers and the words before. Expectation-maximisation estimates from the votes alone how
reliable each labeler is, and a logistic regression trained on the result decides.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from quarterlake.session import new_run_dir

KINDS = ["email", "ip", "card", "phone"]
# Possessive runs that begin where a run begins (or the last match ended) find the same
# matches as plain ones, in linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_DOT = r"(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)"
#: Looser forms that may be personal data too.
LOOSE = {
    "email": r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]{1,64}(?:@|\x20?[\[(]at[\])]\x20?|\x20at\x20)[A-Z0-9-]{1,63}"
             rf"(?:{_DOT}[A-Z0-9-]{{1,63}}){{0,8}}{_DOT}[A-Z]{{2,24}}(?![A-Z0-9-])",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9A-Za-z.(-])\(?[0-9]{2,4}\)?(?:[\x20./-]{1,2}[0-9]{2,4}){2,4}(?![0-9A-Za-z-])",
}
#: What labelers know: country and service domains, usual groupings, and words that come before.
_MAIL_DOMAINS = r"(?i)(gmail|yahoo|outlook|hotmail|icloud|proton|gmx|web|mail[0-9]*|example)\b|(com|org|net|edu|de|fr|es|uk|eu)$"
_PHONE_SHAPE = r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$"
_TYPICAL = r"(?i)\b(tel|phone|telephone|telefon|teléfono|téléphone|call|fax|mobile|cell|e-?mail|mail|contact|write|reach|ip|address|host|server)\b[^A-Za-z]{0,4}(\w+\x20){0,2}$"
_UNTYPICAL = r"(?i)(\b(isbn|issn|order|invoice|version|page|pages|date|no|nr|id|score|part|model|between|from)\b|[$€£#=])[^A-Za-z]{0,4}$"
VOTES = ["strict", "shape", "gazetteer", "typical", "untypical"]


def running_sums(values: Column, block: int = 256) -> Column:
    """For each value the sum of those before it; blocks keep long arrays from quadratic copying."""
    none = F.array().cast("array<bigint>")

    def sums(array: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("sum"), none.alias("before"))
        return F.aggregate(array, start, lambda acc, x: F.struct(
            (acc["sum"] + x).alias("sum"), F.concat(acc["before"], F.array(acc["sum"])).alias("before")), lambda acc: acc["before"])

    total = lambda array: F.aggregate(array, F.lit(0).cast("bigint"), lambda a, x: a + x)
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(block)), lambda i: F.slice(values, i, block))
    long = F.flatten(F.zip_with(blocks, sums(F.transform(blocks, total)), lambda b, s: F.transform(sums(b), lambda x: x + s)))
    return F.when(F.size(values) == 0, none).when(F.size(values) <= block, sums(values)).otherwise(long)


def add_matches(df: DataFrame, name: str, pattern: str, mark: str = "") -> DataFrame:
    """Adds ``name``: begin, end (code points) and text of every match of ``pattern`` in ``_text``.

    The pieces between matches give the places. Texts without ``mark``, in either case, are not searched.
    """
    there = F.contains("_text", F.lit(mark)) if mark and not mark.isalpha() else F.rlike("_text", F.lit(f"(?i){mark}" if mark else "[0-9]"))
    found = df.withColumns({"_found": F.when(there, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)))})
    found = found.withColumn("_gaps", F.when(F.size("_found") > 0, F.split("_text", pattern, -1)))
    length = lambda x: F.char_length(x).cast("bigint")
    both = F.zip_with("_found", F.slice("_gaps", 1, F.greatest(F.size("_found"), F.lit(0))), lambda m, g: length(m) + length(g))
    found = found.withColumn("_lengths", both).withColumn("_before", running_sums(F.col("_lengths")))
    spans = F.transform("_found", lambda m, i: F.struct(
        (F.get("_before", i) + length(F.get("_gaps", i))).alias("begin"),
        (F.get("_before", i) + F.get("_lengths", i)).alias("end"), m.alias("text")))
    empty = F.array().cast("array<struct<begin:bigint,end:bigint,text:string>>")
    return found.withColumn(name, F.coalesce(F.when(F.size("_gaps") > 0, spans), empty)).drop("_found", "_gaps", "_lengths", "_before")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = 2 * digit
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid_card(span: Column) -> Column:
    digits = F.regexp_replace(span["text"], "[ -]", "")
    return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)


#: What a match must fulfil besides its format.
VALID = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: F.rlike(span["text"], F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": _valid_card,
    "phone": lambda span: F.length(F.regexp_replace(span["text"], "[^0-9]", "")).between(9, 15),
}


def strict_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_text`` and one array of valid spans per kind, named after it."""
    df = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    for kind in KINDS:
        df = add_matches(df, f"_{kind}", STRICT[kind], _MARKS[kind])
        df = df.withColumn(f"_{kind}", F.filter(f"_{kind}", VALID[kind]))
    return df


def _candidates(df: DataFrame) -> DataFrame:
    """Adds ``candidates``: loose matches with the labelers' votes, 1 for, -1 against, 0 for none."""
    for kind, pattern in LOOSE.items():
        df = add_matches(df, f"_loose_{kind}", pattern, {"email": "at", "ip": ":"}.get(kind, ""))

    def vote(kind: str):
        def votes(x: Column) -> Column:
            before = F.substring("_text", F.greatest(x["begin"] - 39, F.lit(1)).cast("int"),
                                 F.least(x["begin"], F.lit(40)).cast("int"))
            strict = F.exists(f"_{kind}", lambda s: (s["begin"] <= x["begin"]) & (x["end"] <= s["end"]))
            says = lambda yes, otherwise=0: F.when(yes, F.lit(1)).otherwise(F.lit(otherwise))
            shape = {"phone": F.rlike(x["text"], F.lit(_PHONE_SHAPE)), "email": ~F.rlike(x["text"], F.lit("(?i) at "))}.get(kind, F.lit(True))
            known = {"email": F.rlike(x["text"], F.lit(_MAIL_DOMAINS))}.get(kind, F.lit(False))
            return F.struct(F.lit(kind).alias("kind"), x["begin"].alias("begin"), x["end"].alias("end"),
                            says(strict).alias("strict"), says(shape, -1).alias("shape"), says(known).alias("gazetteer"),
                            says(F.rlike(before, F.lit(_TYPICAL))).alias("typical"),
                            (-says(F.rlike(before, F.lit(_UNTYPICAL)))).alias("untypical"))
        return votes

    return df.withColumn("candidates", F.concat(*[F.transform(f"_loose_{k}", vote(k)) for k in LOOSE]))


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that candidates with each pattern of votes are personal data.

    ``patterns`` are distinct vote vectors with their counts. Each labeler has a rate for
    each of its votes among true and among false candidates; both start from the majority.
    """
    belief = [1 / (1 + math.exp(-sum(v))) for v, _ in patterns]
    for _ in range(rounds):
        weight = [sum(b * n for b, (_, n) in zip(belief, patterns)), sum((1 - b) * n for b, (_, n) in zip(belief, patterns))]
        rates = []
        for k in range(len(patterns[0][0])):
            for value in (-1, 0, 1):
                true = sum(b * n for b, (v, n) in zip(belief, patterns) if v[k] == value)
                false = sum((1 - b) * n for b, (v, n) in zip(belief, patterns) if v[k] == value)
                rates.append(math.log((true + 1) / (weight[0] + 3)) - math.log((false + 1) / (weight[1] + 3)))
        prior = math.log((weight[0] + 1) / (weight[1] + 1))
        belief = [1 / (1 + math.exp(-max(-30, min(30, prior + sum(rates[3 * k + x + 1] for k, x in enumerate(v))))))
                  for v, _ in patterns]
    return belief


def _train(candidates: DataFrame) -> tuple[float, list[float]] | None:
    """Intercept and one coefficient per vote; None if there is nothing to learn from."""
    counted = candidates.groupBy(*VOTES).count().collect()  # at most 3 ** len(VOTES) rows
    if len(counted) < 2:
        return None
    patterns = [(tuple(r[v] for v in VOTES), r["count"]) for r in counted]
    rows = []
    for (votes, n), belief in zip(patterns, estimate_reliability(patterns)):
        rows += [([float(v) for v in votes], 1.0, n * belief), ([float(v) for v in votes], 0.0, n * (1 - belief))]
    data = candidates.sparkSession.createDataFrame(rows, "votes array<double>, label double, weight double")
    model = LogisticRegression(featuresCol="features", weightCol="weight", regParam=0.001, standardization=False).fit(
        data.where("weight > 0").select(array_to_vector("votes").alias("features"), "label", "weight"))
    return model.intercept, list(model.coefficients)


def find_personal_data(docs: DataFrame, least_probability: float = 0.9) -> DataFrame:
    """``doc_id``, ``base_spans`` and ``spans``: arrays of (begin, kind_order, kind, end), in text order.

    Places are code points of the whole text, ends exclusive. ``base_spans`` follow the strict
    formats, ``spans`` also hold candidates that the classifier takes for personal data with
    at least the given probability and that overlap no strict span. A null text is empty;
    rows that repeat are read each.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "personal_data")

    def span(order: Column, kind: Column):
        return lambda x: F.struct(x["begin"].alias("begin"), order.alias("kind_order"), kind.alias("kind"), x["end"].alias("end"))

    base = F.array_sort(F.concat(*[F.transform(f"_{k}", span(F.lit(i), F.lit(k))) for i, k in enumerate(KINDS)]))
    (_candidates(strict_spans(docs.select("doc_id", "text"))).select("doc_id", base.alias("base_spans"), "candidates")
     .write.parquet(folder))
    found = spark.read.parquet(folder)
    model = _train(found.select(F.inline("candidates")))
    if model is None:
        return found.select("doc_id", "base_spans", F.col("base_spans").alias("spans"))
    intercept, weights = model
    order = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1

    def accepted(x: Column) -> Column:
        score = F.lit(intercept)
        for name, w in zip(VOTES, weights):
            score = score + w * x[name]
        free = ~F.exists("base_spans", lambda s: (s["begin"] < x["end"]) & (x["begin"] < s["end"]))
        return (score >= math.log(least_probability / (1 - least_probability))) & free

    more = F.transform(F.filter("candidates", accepted), lambda x: span(order(x["kind"]), x["kind"])(x))
    return found.select("doc_id", "base_spans", F.array_sort(F.concat("base_spans", more)).alias("spans"))
