"""Secret scanning with a random forest that weeds out false positives.

Long strings with digits are candidates: keys and passwords, but also checksums,
serial numbers and paths. So is whatever is assigned to a credential's name or stands as the
password in an address. A forest judges each by its length, how often its
characters change class, how much of it is dictionary words, how path-like it is,
and the words beside it. It is trained on examples made by rule (see ``secret_examples``) and on labelled
findings where there are any.

Everything runs on DataFrame functions and Spark ML. No value is written to storage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.frames import kept, marked_apart, row_mark, unused
from adtally.llm.secret_examples import examples

SHORTEST = 12
CANDIDATE = rf"([A-Za-z0-9+/_\-]{{{SHORTEST},}})"
#: Names that credentials are assigned to.
CREDENTIAL = r"(?i)(passw|pwd|secret(?!ar)|token(?!i[sz])|api.?key|access.?key|private.?key|auth(?!or(?!i[sz]))|credential)"
#: How keys start that issuers mark as theirs.
ISSUED = r"^(AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk_(live|test)_)"
#: A credential's name with all that stands between it and its value on the same line, and the value.
ASSIGNMENT = CREDENTIAL + r"[\w.\-]{0,64}\\?[\"']?[ \t]*(?:=>|={1,3}|:=|:(?!:))[ \t]*(?:(?:bearer|basic)[ \t]+)?"
VALUE = r"(?:\"[^\"\n]+\"|'[^'\n]+'|\\?[\"']?[^\s\"']+)"
#: The user in an address, before a password.
USER = r"://[^\s/:@?#]{0,64}:"
PLACED = rf"(?:{ASSIGNMENT}{VALUE}|{USER}[^\s/@]+(?=@))"
#: Words before values that are no secrets.
HARMLESS = r"(?i)(sha\d*|md5|commit|checksum|digest|uuid|order|invoice|phone|card|isbn|version)"
#: Common parts of names in code, configuration and addresses.
DICTIONARY = ("access", "admin", "album", "article", "backup", "build", "config", "content", "data", "date", "default", "document", "download", "example", "file", "home", "image", "index", "item", "list", "local", "mail", "main", "master", "model", "module", "name", "news", "number", "page", "photo", "post", "product", "release", "report", "sample", "server", "service", "session", "site", "source", "static", "style", "system", "table", "test", "text", "title", "update", "upload", "user", "version", "video", "view", "world")

#: Labelled findings that the forest is trained on beside the examples, at most; up to half of them secrets, up to half harmless.
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 8
FEATURES = ("length", "digits", "capitals", "symbols", "hexadecimal", "transitions", "variety", "covered", "path", "named", "harmless", "issued", "assigned_by_sign", "in_sentence")


def findings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``place`` (0-based word), ``value``, ``before`` and ``after`` (the text beside it) of every candidate.

    ``assigned`` marks those that are candidates only because a credential's name stands before them.
    """
    return long_strings(docs, key, text).withColumn("assigned", F.lit(False)).union(assigned_values(docs, key, text).withColumn("assigned", F.lit(True)))


def assigned_values(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Values of any length assigned to a credential's name, up to the closing quote or white space, without
    those that ``long_strings`` finds. ``before`` is the name with the sign between them."""
    spaces = lambda x: F.regexp_count(x, F.lit(r"\s+"))
    parted = docs.select(
        F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.split(text, PLACED).alias("gaps"), F.regexp_extract_all(text, F.lit(PLACED), F.lit(0)).alias("met"),
    ).where(F.size("met") > 0)
    each = parted.select("id", "row", "gaps", F.posexplode("met").alias("at", "all"))
    each = each.select("id", "row", "at", "all", F.get("gaps", F.col("at")).alias("gap"), F.regexp_extract("all", rf"^{USER}|{ASSIGNMENT}" + r"\\?[\"']?", 0).alias("before"), F.regexp_extract(F.coalesce(F.get("gaps", F.col("at") + 1), F.lit("")), r"^[^\n]{0,24}", 0).alias("after"))
    so_far = F.sum(spaces(F.col("gap")) + spaces(F.col("all"))).over(Window.partitionBy("row").orderBy("at"))
    rest = F.substr("all", F.length("before") + 1)
    # a sentence or a list may go on behind a value without quotes
    value = F.when(rest.rlike(r"[\"']$"), F.regexp_replace(rest, r"[\"']$", "")).otherwise(F.regexp_replace(rest, r"[,;.)\]}>\\]+$", ""))
    found = each.select("id", (so_far - spaces(F.col("all")) + spaces(F.col("before"))).cast("int").alias("place"), value.alias("value"), "before", "after")
    return found.where((F.length("value") > 0) & ~(F.col("value").rlike(f"^{CANDIDATE}$") & F.col("value").rlike("[0-9]")))


def long_strings(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Strings of ``SHORTEST`` or more characters with a digit.

    A word may hold several, as addresses and JSON without spaces do; each has what
    stands between it and its neighbours in the word beside it.
    """
    words = docs.select(F.col(key).alias("id"), F.split(F.col(text), r"\s+").alias("words"))
    placed = words.select("id", "words", F.posexplode_outer("words").alias("place", "word")).where(F.length("word") >= SHORTEST)
    beside = lambda i: F.coalesce(F.get("words", F.col("place") + i), F.lit(""))
    parted = placed.select(
        "id", "place", F.concat_ws(" ", beside(-2), beside(-1), F.lit("")).alias("earlier"), beside(1).alias("later"),
        F.split("word", CANDIDATE).alias("gaps"), F.regexp_extract_all("word", F.lit(CANDIDATE)).alias("values"),
    )
    found = parted.select("*", F.posexplode_outer("values").alias("at", "value")).where(F.col("value").rlike("[0-9]"))
    before = F.concat(F.when(F.col("at") == 0, F.col("earlier")).otherwise(""), F.get("gaps", F.col("at")))
    after = F.when(F.col("at") == F.size("values") - 1, F.col("later")).otherwise(F.get("gaps", F.col("at") + 1))
    return found.select("id", "place", "value", before.alias("before"), after.alias("after"))


def _share(pattern: str, of: Column) -> Column:
    return F.regexp_count(of, F.lit(pattern)) / F.length(of)


def featured(found: DataFrame) -> DataFrame:
    value, beside = F.col("value"), F.concat_ws(" ", "before", "after")
    covered = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    columns = {
        "length": F.length(value).cast("double"),
        "digits": _share("[0-9]", value),
        "capitals": _share("[A-Z]", value),
        "symbols": _share(r"[^A-Za-z0-9/_\-]", value),
        "hexadecimal": value.rlike("^([0-9a-f]{16,}|[0-9A-F]{16,})$").cast("double"),
        "transitions": _share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]", value),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "covered": 1 - F.length(covered) / F.length(value),
        "path": _share(r"[/_\-]", value),
        "named": beside.rlike(CREDENTIAL).cast("double"),
        "harmless": F.col("before").rlike(HARMLESS).cast("double"),
        "issued": value.rlike(ISSUED).cast("double"),
        "assigned_by_sign": F.col("before").rlike(r"=\s*\\?[\"']?$|[\"']$|:$").cast("double"),
        # a word without quotes that others follow
        "in_sentence": (value.rlike(r"^\p{L}[\p{L}'\-]*$") & F.col("after").rlike(r"^[,;]?[ \t]+\p{L}")).cast("double"),
    }
    return found.withColumns(columns)


def trained(spark: SparkSession, labelled: DataFrame | None = None) -> PipelineModel:
    """The forest, fitted on made examples and on findings with ``label`` (1: a secret)."""
    texts = kept(examples(spark), "examples")
    made = findings(texts, "row", "text").join(texts.select(F.col("row").alias("id"), "planted", "label"), "id")
    sample = featured(made.where(F.col("value") == F.col("planted"))).select(*FEATURES, "label")
    if labelled is not None:
        chosen = featured(labelled).where(F.col("label").isNotNull()).select(*FEATURES, F.col("label").cast("double").alias("label"), F.xxhash64("id", "place", "value").alias("_order"))
        # drawn from each label, as secrets may be very rare
        for label in (0, 1):
            sample = sample.union(chosen.where(F.col("label") == label).orderBy("_order").limit(TRAINING_ROWS // 2).drop("_order"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", probabilityCol="_votes", rawPredictionCol="_raw", predictionCol="_said", numTrees=TREES, maxDepth=DEPTH, seed=3)
    return Pipeline(stages=[vector, forest]).fit(kept(sample, "sample"))


#: Votes that make a finding a secret.
SECRET = 0.5


def scan(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``place``, ``value``, ``score`` (the forest's share of votes for a secret) and ``secret`` of every candidate in ``docs``.

    ``labelled`` has findings with ``label`` (1: a secret) to learn from beside the made examples.
    NULL and empty texts have none. Repeated rows repeat their findings.
    """
    return judged(docs, trained(docs.sparkSession, labelled), key, text).select("id", "place", "value", "score", "secret")


def judged(docs: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    said = model.transform(featured(findings(docs, key, text)))
    return said.withColumn("score", vector_to_array("_votes")[1]).withColumn("secret", F.col("score") >= SECRET).drop("_features", "_votes", "_raw", "_said")


def secret_report(docs: DataFrame) -> DataFrame:
    """Every candidate with its verdict. Values are shown by their first four characters and a digest."""
    return scan(docs).select(
        F.col("id").alias("doc_id"), "place", F.rpad(F.substring("value", 1, 4), 8, "*").alias("masked"),
        F.sha2("value", 256).alias("value_sha256"), "score", "secret",
    )


MASK = "[secret]"
#: An assigned value with a digit and so many characters is masked wherever it occurs; others may be
#: ordinary words or numbers elsewhere, and are masked where they are assigned.
DISTINCT = 6


def redacted(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``.

    The documents that have secrets are found first. Only they are joined with their secrets; the others pass as they are.
    """
    row, model = unused("_row", docs), trained(docs.sparkSession)
    marked = docs.withColumn(row, row_mark(key, text))
    having = kept(judged(marked, model, row, text).where("secret").select(F.col("id").alias(row)).distinct(), "having")
    alone, rest = marked_apart(marked, row, having)
    clean, leaking = (rest.join(having, row, how).select(marked.columns) for how in ("left_anti", "left_semi"))

    anywhere = ~F.col("assigned") | (F.length("value") >= DISTINCT) & F.col("value").rlike("[0-9]")
    found, put = (F.when(anywhere, x).otherwise(F.concat("before", x)) for x in (F.col("value"), F.lit(MASK)))
    secrets = judged(leaking, model, row, text).where("secret").groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct(found.alias("found"), put.alias("put"))).alias("_secrets"))
    # longer values first, as one may lie in another
    longest = F.array_sort(secrets["_secrets"], lambda a, b: F.length(b.found) - F.length(a.found))
    masked = F.aggregate(longest, leaking[text], lambda t, s: F.replace(t, s.found, s.put))
    joined = leaking.join(secrets, leaking[row] == secrets["_id"])
    return alone.union(clean).select(docs.columns).union(joined.select(*(masked.alias(c) if c == text else leaking[c] for c in docs.columns)))
