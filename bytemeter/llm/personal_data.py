"""Finding personal data: strict patterns, widened by boosted trees over loose candidates.

The patterns with their checks (octets, check digits, digit counts) give the
base spans. Two loose generators then propose anything that resembles a phone
number or an address. Boosted trees score the proposals by their format and by
the words before them, and those above a calibrated threshold are added where
no base span lies. The trees learn from the corpus itself: proposals on a base
span are positive. A proposal never includes the leading ``+`` that the strict
phone pattern demands, so that the trees must recognise a number by its format.

A proposal elsewhere is negative unless it is written like one of the corpus's
base phone numbers without the ``+``, or without the country code. That is most
likely a phone number too, so it counts neither way. Unbroken digits, dates,
addresses and card numbers are negative however phone numbers are written.

The fitted trees become column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.common import let, read_table
from bytemeter.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
# A match can only start where a run of its first characters does, or where the
# match before it ended; saying so keeps the search linear in very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

LIKE_EMAIL = r"(?<![^\s<(\[])[^\s@]{1,64}@[^\s@]{3,64}"
LIKE_PHONE = r"(?<![0-9])[0-9(][0-9\x20().-]{6,22}[0-9](?![0-9])"
COUNTRY_CODE = r"^[0-9]{1,3}(?:[\x20.-]+|(?=\())"
NO_PHONE = r"^(?:[0-9]+|[0-9]{4}([\x20.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([\x20.-])[0-9]{1,2}\2[0-9]{4})$"    # digits in one run, dates
CUES = r"(?i)(?:tel|phone|call|fax|mobile|mail|contact)\W{0,3}$"
TRAINING_DOCS = 20_000   # the trees are fitted on the proposals of so many documents at most
LEAST_EXAMPLES = 20      # of either kind; with fewer, nothing is added to the base spans
PRECISION = 0.98         # of the selected proposals that are known to be right or wrong, on documents not used for fitting
TREES, DEPTH = 10, 3


@dataclass(frozen=True)
class SpanModel:
    trees: list[tuple[float, object]]
    threshold: float


def found(text: Column, pattern: str, worth_trying: Column) -> Column:
    """Matches as structs of start, end (code points, end exclusive) and value, in order."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(pieces, nothing, lambda a, x: F.struct(
        (a["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"), F.concat(a["starts"], F.array(a["at"] + x["gap"])).alias("starts")))["starts"]
    spans = F.zip_with(F.slice(starts, 1, F.size(starts) - 1), values, lambda start, value: F.struct(
        start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")))
    return F.when(worth_trying, spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def check_digit_holds(number: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the strict patterns, as structs of kind (place in KINDS), start, end and value."""
    numbers = text.rlike(r"[0-9][\x20.()-]?[0-9]")
    checks = (
        (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        (IP, numbers | text.rlike(r"[0-9]\.[0-9]"), lambda v: v.rlike(OCTETS)),
        (CARD, numbers, lambda v: let(digits(v), lambda d: F.length(d).between(13, 19) & check_digit_holds(d))),
        (PHONE, F.contains(text, F.lit("+")), lambda v: F.length(digits(v)).between(9, 15)))

    def checked(kind: int) -> Column:
        pattern, tried, check = checks[kind]
        return F.transform(F.filter(found(text, pattern, tried), lambda x: check(x["value"])), lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))
    return F.concat(*map(checked, range(len(KINDS))))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))


def written_form(value: Column) -> list[Column]:
    """The features that depend on the candidate's characters alone."""
    return [F.length(digits(value)), F.length(value), F.regexp_count(value, F.lit("[0-9]+")), F.regexp_count(value, F.lit(r"[()]")),
            F.regexp_count(value, F.lit(r"\.")), F.regexp_count(value, F.lit("-")), F.regexp_count(value, F.lit("[0-9]{7}")),
            F.regexp_count(value, F.lit(r"[^\p{ASCII}]"))]


def proposals(text: Column) -> Column:
    """Loose candidates with the features the trees see."""
    def described(x: Column, kind: int) -> Column:
        value, before = x["value"], F.substring(text, F.greatest(x["start"] - 11, F.lit(1)), F.least(x["start"], F.lit(12)))
        features = [*written_form(value), F.lit(kind), before.rlike(CUES).cast("int")]
        return F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), value.alias("value"),
                        F.array(*[f.cast("double") for f in features]).alias("features"))
    return F.concat(F.transform(found(text, LIKE_EMAIL, F.contains(text, F.lit("@"))), lambda x: described(x, 0)),
                    F.transform(found(text, LIKE_PHONE, text.rlike(r"[0-9][\x20.()-]*[0-9]")), lambda x: described(x, 3)))


def score(features: Column, model: SpanModel) -> Column:
    """The trees' sum as an expression: above 0 for spans that look like personal data."""
    def branch(node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, limit, low, high = node
        return F.when(features[feature] <= limit, branch(low)).otherwise(branch(high))
    return reduce(Column.__add__, [branch(tree) * weight for weight, tree in model.trees])


def labelled_proposals(rows: DataFrame) -> DataFrame:
    """Proposals with ``label``, 1 on a base span and 0 elsewhere, without those that may be phone numbers lacking their ``+``.

    ``rows`` holds a proposal ``x`` and the base spans of its document. In the
    result, ``local`` has the features of a base phone number written without its
    country code; it is null for all other proposals.
    """
    x, value = F.col("x"), F.col("x.value")

    def shape(number: Column) -> Column:
        return F.regexp_replace(number, "[0-9]", "9")

    on_phone = F.exists("base", lambda b: (b["kind"] == 3) & (b["start"] + 1 == x["start"]) & (b["end"] == x["end"])) & ~value.rlike(NO_PHONE)
    local = F.when(on_phone & value.rlike(COUNTRY_CODE), F.regexp_replace(value, COUNTRY_CODE, ""))
    local = F.when(~local.rlike(NO_PHONE), local)
    label = overlaps(x, F.filter("base", lambda b: b["kind"].isin(0, 3)))
    unsure = ~label & ~overlaps(x, F.col("base")) & ~value.rlike(NO_PHONE)
    rows = checkpointed(rows.select(
        "doc_id", "x.features", label.cast("double").alias("label"), F.when(unsure, shape(value)).alias("unsure"),
        F.when(on_phone, F.array(shape(value), shape(local))).alias("shapes"),
        F.when(local.isNotNull(), F.concat(F.array(*[f.cast("double") for f in written_form(local)]), F.slice("x.features", 9, 2))).alias("local")))
    phones = rows.select(F.explode("shapes").alias("unsure")).where("unsure is not null").distinct()
    return checkpointed(rows.join(F.broadcast(phones), "unsure", "left_anti").select("doc_id", "features", "label", "local"))


def fit_spans(docs: DataFrame, most: int = TRAINING_DOCS) -> SpanModel | None:
    """Trees and threshold, from the proposals of at most ``most`` documents that have any.

    The threshold is the lowest at which the wanted precision holds on the third
    of the documents kept out of the fit. None if there are too few examples.
    """
    text = F.col("text")
    # Only ids are sorted; the texts they pick are searched where they lie.
    picked = (docs.where("text is not null").where(text.rlike(r"@|[0-9][\x20.()-]*[0-9]"))
              .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.where("text is not null").join(F.broadcast(picked), "doc_id", "left_semi")
            .select("doc_id", base_spans(text).alias("base"), proposals(text).alias("proposals"))
            .select("doc_id", "base", F.explode("proposals").alias("x")))
    rows = labelled_proposals(rows).withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0)
    seen = {(row["held_out"], row["label"]): row["count"] for row in rows.groupBy("held_out", "label").count().collect()}
    if min(seen.get((part, label), 0) for part in (False, True) for label in (0.0, 1.0)) < LEAST_EXAMPLES:
        return None
    examples = rows.where("not held_out")
    examples = examples.select("label", "features").unionByName(examples.where("local is not null").select("label", F.col("local").alias("features")))
    fitted = GBTClassifier(labelCol="label", featuresCol="x", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(
        examples.select("label", array_to_vector("features").alias("x")))

    def plain(node):
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction())
        return node.split().featureIndex(), float(node.split().threshold()), plain(node.leftChild()), plain(node.rightChild())

    model = SpanModel([(float(w), plain(tree._java_obj.rootNode())) for w, tree in zip(fitted.treeWeights, fitted.trees, strict=True)], 0.0)
    steps = (rows.where("held_out").groupBy(F.floor(score(F.col("features"), model) * 20).alias("step"))
             .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect())
    right = n = 0
    threshold = float("inf")
    for row in steps:
        right, n = right + row["right"], n + row["n"]
        if right / (n + 1) >= PRECISION and row["step"] >= 0:
            threshold = row["step"] / 20
    return SpanModel(model.trees, threshold)


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (kind, start, end, value), ordered by kind and start.

    ``spans`` holds the base spans and those the model adds. A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("base", F.array_sort(base_spans(text)))
    if model is None or model.threshold == float("inf"):
        return rows.withColumn("spans", F.col("base"))
    added = F.filter(proposals(text), lambda x: ~overlaps(x, F.col("base")) & (score(x["features"], model) >= model.threshold))
    plain = F.transform(added, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))
    return rows.withColumn("spans", F.array_sort(F.concat("base", plain)))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans give one mark."""
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])
    by_place = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(by_place, begin, lambda a, x: F.struct(
        F.greatest(a["at"], x["end"]).alias("at"),
        F.when(x["start"] < a["at"], a["out"]).otherwise(
            F.concat(a["out"], F.substring(text, a["at"] + 1, x["start"] - a["at"]), F.get(names, x["kind"]))).alias("out")))
    return F.when(F.size(spans) == 0, text).otherwise(
        let(done, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, checksum and places of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = find_personal_data(docs, fit_spans(docs)).select("doc_id", "base", "spans")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return rows.select("doc_id", *map(count, range(len(KINDS))),
                       F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
