"""Personal data in texts: fixed formats, and identifiers that stand where such data stands.

E-mail addresses, IP addresses, card and phone numbers are found by their format.
They seed a bootstrapped search: the words in front of them are patterns, and a graph
of patterns and the values after them is scored round by round, so that patterns with
mostly trusted values gain confidence and pass it on. Strings of letters and digits
after a trusted pattern are reported as identifiers too. Everything runs as Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import documents
from rivulet.session import scratch_dir, staged

#: The formats, in the order in which spans are listed. They never go back over what they
#: have matched, and start only where a match can start, so long texts take linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",  # shorter numbers are no cards, and long texts can hold very many of them
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Letters and digits, also in groups with hyphens between them, with a digit among them. Shorter ones than eight characters
#: are counts, years and page numbers as a rule.
IDENTIFIER = (r"(?<![A-Za-z0-9])(?<![A-Za-z0-9]-)(?=[A-Za-z-]*+[0-9])(?=[A-Za-z0-9-]{8})"
              r"[A-Za-z0-9]++(?:-[A-Za-z0-9]++)*+")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SPANS = "array<struct<start:int,stop:int,found:string,before:string>>"


def matches(text: Column, regex: str) -> Column:
    """All matches in a text: where they start and stop in code points, what was found, and the text before.

    The parts between matches and the matches themselves give the positions by adding up lengths.
    """
    parts = F.zip_with(F.split(text, regex, -1), F.regexp_extract_all(text, F.lit(regex), F.lit(0)),
                       lambda part, found: F.struct(part.alias("part"), found.alias("found")))
    last_words = lambda part: F.reverse(F.regexp_extract(F.reverse(part), r"^\s*+\S++(?:\s++\S++)?", 0))
    start = lambda state, x: (state.at + F.char_length(x.part)).cast("int")
    stop = lambda state, x: (start(state, x) + F.coalesce(F.char_length(x.found), F.lit(0))).cast("int")
    summed = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
        lambda state, x: F.struct(stop(state, x).alias("at"), F.when(x.found.isNull(), state.spans).otherwise(
            F.concat(state.spans, F.array(F.struct(start(state, x).alias("start"), stop(state, x).alias("stop"),
                                                   x.found.alias("found"), last_words(x.part).alias("before"))))
        ).cast(_SPANS).alias("spans")))
    return F.when(text.rlike(regex), summed.spans).otherwise(F.array().cast(_SPANS))


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check digit of card numbers: every second digit from the right is doubled."""
    turned = F.reverse(number)
    doubled = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0),
                        lambda n, i: n + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    return total % 10 == 0


VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda found: F.when(F.char_length(digits(found)).between(13, 19), passes_luhn(digits(found))).otherwise(False),
    "phone": lambda found: F.char_length(digits(found)).between(9, 15),
}


def valid_spans(spans: Column, valid) -> Column:
    return F.filter(spans, lambda s: valid(s.found))


def pattern(before: Column) -> Column:
    """The last two words before a value, in lower case; null at the start of a text."""
    tokens = F.filter(F.split(F.lower(before), r"\s+"), lambda w: w != "")
    return F.when(F.size(tokens) >= 2, F.concat_ws(" ", F.get(tokens, F.size(tokens) - 2), F.get(tokens, F.size(tokens) - 1)))


def find_formats(docs: DataFrame) -> DataFrame:
    """Replaces ``text`` by a column of valid spans for each format and one of other identifiers."""
    text = F.coalesce("text", F.lit(""))
    marks = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = docs
    for kind, regex in FORMATS.items():
        spans = valid_spans(matches(text, regex), VALID[kind])
        found = found.withColumn(kind, F.when(marks[kind], spans).otherwise(F.array().cast(_SPANS)) if kind in marks else spans)
    found = found.withColumn("identifier", matches(text, IDENTIFIER))
    apart = lambda s: ~F.exists(F.concat(*FORMATS), lambda b: (s.start < b.stop) & (b.start < s.stop))
    return found.withColumn("identifier", F.filter("identifier", apart))


def trusted_patterns(found: DataFrame, least_trusted: int = 3, confidence: float = 0.7) -> DataFrame:
    """Patterns whose values are trusted, as one column ``pattern``.

    Values found by format are trusted from the start. In each round a pattern is scored by its trusted values over
    the number of its values plus 1. With at least ``confidence``, and ``least_trusted`` different trusted values, it
    is trusted, and so are all its values from then on. Rounds go on until no pattern is added, so an identifier can
    be any number of patterns away from those found by format.
    """
    spans = lambda column, seed: found.select(F.explode(column).alias("s")).select(
        pattern(F.col("s.before")).alias("pattern"), F.xxhash64("s.found").alias("value"), F.lit(seed).alias("seed"))
    edges = staged(spans(F.concat(*FORMATS), True).unionAll(spans("identifier", False)).where("pattern is not null")
                   .groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "patterns")
    seeds = edges.where("seed").select("value")
    trusted, size = staged(seeds.distinct(), "trusted-values"), 0
    while True:
        scores = edges.join(trusted.withColumn("known", F.lit(True)), "value", "left").groupBy("pattern").agg(
            F.count("known").alias("trusted"), (F.count("known") / (F.count("*") + 1)).alias("score"))
        patterns = staged(scores.where((F.col("trusted") >= least_trusted) & (F.col("score") >= confidence)).select("pattern"),
                          "trusted-patterns")
        before, size = size, patterns.count()
        if size == before:
            return patterns
        trusted = staged(edges.join(patterns, "pattern").select("value").unionAll(seeds).distinct(), "trusted-values")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of each row of ``docs`` (``doc_id``, ``text``), in code points with an exclusive end.

    Returns ``doc_id``, ``text_key`` (a hash of the text), a column of spans for each format, and
    ``identifier`` with what trusted patterns have found. One row per input row; a null or empty text has
    no spans. What was found by format is written to the shared folder, so that the texts are read once.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "personal-data")
    find_formats(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))).drop("text").write.parquet(path)
    found = spark.read.parquet(path)
    candidates = found.where(F.size("identifier") > 0).select(
        "doc_id", "text_key", F.explode("identifier").alias("s")).withColumn("pattern", pattern(F.col("s.before")))
    known = (candidates.join(trusted_patterns(found), "pattern")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
             .agg(F.array_sort(F.collect_set("s")).alias("trusted")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return found.join(known, same, "left").select(
        "doc_id", "text_key", *FORMATS, F.coalesce("trusted", F.array().cast(_SPANS)).alias("identifier"))


def listed(kinds) -> Column:
    """``kind:start:stop`` of all spans, by kind and then start, joined by commas."""
    name = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s.start, s.stop))
    return F.array_join(F.concat(*map(name, kinds)), ",")


def report(docs: DataFrame) -> DataFrame:
    """Counts, a digest and the list of the personal data in each of ``docs`` (``doc_id``, ``text``).

    ``base_sha256`` covers what was found by format; ``spans`` also lists identifiers found by context.
    """
    found = find_personal_data(docs)
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS]
    return found.select("doc_id", *counts, F.sha2(listed(FORMATS), 256).alias("base_sha256"),
                        listed([*FORMATS, "identifier"]).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return report(documents(spark, data_dir))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in angle brackets.

    Other columns stay as they are. Of overlapping spans the one that starts first is masked, and what
    reaches beyond it after it.
    """
    found = find_personal_data(docs)
    named = lambda kind: F.transform(kind, lambda s: F.struct(
        s.start.alias("start"), s.stop.alias("stop"), F.lit(kind).alias("kind")))
    spans = F.array_sort(F.concat(*map(named, [*FORMATS, "identifier"])))
    found = (found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), spans.alias("_spans"))
             .where(F.size("_spans") > 0).dropDuplicates(["_id", "_key"]))
    text = F.col("text")
    between = lambda start, stop: F.substring(text, start + 1, F.greatest(stop - start, F.lit(0)))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate("_spans", state, lambda a, s: F.when(s.stop <= a.at, a).otherwise(F.struct(
        s.stop.alias("at"), F.concat(a.done, between(a.at, s.start), F.lit("<"), s.kind, F.lit(">")).alias("done"))))
    rest = F.concat(masked.done, between(masked.at, F.char_length(text)))
    joined = docs.join(found, docs.doc_id.eqNullSafe(found._id) & (F.xxhash64(docs.text) == found._key), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(rest)).select(*docs.columns)
