"""Personal data by fixed formats and bootstrapped contextual extraction.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
formats. They also serve as seeds: the word before a seed is a lexical pattern for its
kind. Patterns and the identifiers they introduce form a graph that is scored in
rounds: a pattern is as good as the identifiers behind it, an unseen identifier as
good as its best pattern. Patterns that stay near certain and have enough different
seeds mark the unseen identifiers behind them as personal data.

Every expression is a built-in Spark function. Positions follow from the lengths of
the text between matches, so each text is scanned once per kind, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearstock.llm.links import frozen

#: Kinds in their standing order and their formats. Lookbehinds and possessive
#: quantifiers keep the search linear; they find the same matches as the plain forms.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match of the kind has; texts without it are not searched.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Other tokens with a digit, which may turn out to be identifiers.
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
LEAST_DIGITS = 6


def _luhn(digits: Column) -> Column:
    """Whether a string of digits ends in a valid check digit."""
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = F.transform(
        places,
        lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
    )
    total = F.aggregate(doubled, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x))
    return total % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match passes the check of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.when(n.between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(10, 15))
        .when(kind == "token", n >= LEAST_DIGITS)
        .otherwise(True)
    )


def _matches(kind: str, text: Column, pattern: str, needs: str) -> Column:
    """Every match of a kind with the length of the text before it and the word that ends there."""
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    parts = F.transform(
        pairs,
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            F.length(x["gap"]).alias("gap"),
            F.lower(F.regexp_extract(F.right(x["gap"], F.lit(48)), r"(\S++)\s*+$", 1)).alias("before"),
            x["value"].alias("value"),
        ),
    )
    return F.when(F.contains(text, F.lit(needs)), parts).otherwise(F.array().cast(PARTS))


PARTS = "array<struct<kind:string,gap:int,before:string,value:string>>"


def _spans(docs: DataFrame) -> DataFrame:
    """All valid format matches and free tokens: ``doc_key``, ``kind``, ``start``, ``end``, ``before``, ``value``."""
    text = F.col("text")
    kinds = [_matches(k, text, p, NEEDS[k]) for k, p in FORMATS.items()] + [_matches("token", text, TOKEN, "")]
    found = (
        docs.where(text.rlike("[0-9]") | F.contains(text, F.lit("@")))
        .select("doc_key", F.concat(*kinds).alias("parts"))
        .where(F.exists("parts", lambda x: x["value"].isNotNull()))
        .dropDuplicates(["doc_key"])
        .select("doc_key", F.posexplode("parts").alias("place", "part"))
        .select("doc_key", "place", "part.*")
    )
    upto = Window.partitionBy("doc_key", "kind").orderBy("place")
    length = F.length("value")
    ends = found.withColumn("end", F.sum(F.col("gap") + F.coalesce(length, F.lit(0))).over(upto).cast("long"))
    return (
        ends.where("value IS NOT NULL")
        .where(_holds(F.col("kind"), F.col("value")))
        .select("doc_key", "kind", (F.col("end") - length).alias("start"), "end", "before", "value")
    )


def _free(spans: DataFrame) -> DataFrame:
    """Format matches, and the tokens that overlap none of them."""
    order = Window.partitionBy("doc_key").orderBy("start", "end")
    is_base = F.col("kind") != "token"
    reach = F.max(F.when(is_base, F.col("end"))).over(order)
    following = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    coming = F.min(F.when(is_base, F.col("start"))).over(following)
    return (
        spans.withColumn("reach", reach)
        .withColumn("coming", coming)
        .where(is_base | ((F.coalesce("reach", F.lit(0)) <= F.col("start")) & (F.coalesce("coming", "end") >= F.col("end"))))
        .drop("reach", "coming")
    )


def score_patterns(found: DataFrame, rounds: int) -> DataFrame:
    """Confidence of each pattern for each kind, from ``kind``, ``before`` and ``value``.

    Returns ``before``, ``kind``, ``confidence`` (mean score of the different
    identifiers behind the word, one doubtful identifier added) and ``seeds``.
    """
    # One row per pattern and identifier, so frequent words and repeated values weigh once.
    graph = frozen(found.where("before <> ''").groupBy("before", "value", "kind").count().drop("count"))
    sizes = graph.groupBy("before").agg(F.count_distinct("value").alias("identifiers"))
    seeds = graph.where("kind <> 'token'").withColumn("score", F.lit(1.0))
    unseen = graph.where("kind = 'token'").select("before", "value")
    scored = seeds
    for step in range(rounds):
        patterns = (
            scored.groupBy("before", "kind")
            .agg(F.sum("score").alias("good"), F.sum((F.col("score") == 1.0).cast("int")).alias("seeds"))
            .join(sizes, "before")
            .select("before", "kind", (F.col("good") / (F.col("identifiers") + 1)).alias("confidence"), "seeds")
        )
        if step == rounds - 1:
            return patterns
        best = (
            unseen.join(patterns, "before")
            .groupBy("value", "kind")
            .agg(F.max(F.least("confidence", F.lit(0.999))).alias("score"))
        )
        scored = seeds.unionByName(unseen.join(best, "value").select("before", "value", "kind", "score"))
    raise ValueError("rounds must be at least 1")


def find_personal_data(
    docs: DataFrame, rounds: int = 3, min_confidence: float = 0.9, min_seeds: int = 10
) -> DataFrame:
    """All personal data spans of whole texts.

    Returns one row per span: ``doc_key`` (a hash of ``doc_id`` and ``text``, so that
    repeated rows share their spans), ``kind``, ``start`` and ``end`` (in code points,
    end exclusive), ``value`` and ``by_format`` (false: found by its context). A
    document without personal data, a null and an empty text give no rows. Other
    columns are ignored. A pattern needs ``min_seeds`` different seeds and a
    confidence of ``min_confidence`` before it marks anything.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    spans = frozen(_free(_spans(keyed)))
    good = (
        score_patterns(spans, rounds)
        .where((F.col("confidence") >= min_confidence) & (F.col("seeds") >= min_seeds))
        .groupBy("before")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
    )
    unseen = spans.where("kind = 'token'").join(good, "before").withColumn("kind", F.col("best.kind"))
    columns = ["doc_key", "kind", "start", "end", "value"]
    return (
        spans.where("kind <> 'token'")
        .select(*columns, F.lit(True).alias("by_format"))
        .union(unseen.select(*columns, F.lit(False)))
    )


def _masked(text: Column, kind: str) -> Column:
    """The text with the valid matches of one kind replaced."""
    pairs = F.arrays_zip(
        F.split(text, FORMATS[kind], -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(FORMATS[kind]), F.lit(0)).alias("value"),
    )
    parts = F.transform(
        pairs,
        lambda x: F.concat(
            x["gap"],
            F.when(x["value"].isNull(), "")
            .when(_holds(F.lit(kind), x["value"]), f"[{kind}]")
            .otherwise(x["value"]),
        ),
    )
    return F.array_join(parts, "")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data by its kind in brackets, as in ``[email]``.

    Returns all rows and columns of ``docs``; ``n_chars``, where present, follows the new
    text. Formats are replaced in their standing order, so of two that overlap the
    earlier kind wins. Identifiers found by context are replaced wherever they occur
    in their document. Texts without personal data stay as they are, null included.
    """
    text = F.col("text")
    by_context = (
        find_personal_data(docs)
        .where("NOT by_format")
        .groupBy(F.col("doc_key").alias("context_key"))
        .agg(F.collect_set(F.struct("value", "kind")).alias("unseen"))
    )
    out = docs.join(by_context, F.xxhash64("doc_id", "text") == F.col("context_key"), "left").withColumn(
        "text",
        F.when(F.col("unseen").isNull(), text).otherwise(
            F.aggregate("unseen", text, lambda t, x: F.replace(t, x["value"], F.concat(F.lit("["), x["kind"], F.lit("]"))))
        ),
    )
    for kind in FORMATS:
        searched = F.contains(text, F.lit(NEEDS[kind])) & text.rlike("[0-9]|@")
        out = out.withColumn("text", F.when(searched, _masked(text, kind)).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
