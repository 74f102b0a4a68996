"""Find credentials in texts and sort out false positives with a random forest.

Every run of 12 or more letters, digits and key characters is a candidate, and so is every
value after a credential's name, whatever its length and characters. Most are no secrets:
long words, addresses, account numbers, file names. A forest trained on labelled findings
judges each one by its length and changes of character class, by how
much of it dictionary words cover, and by the path and words around it. Only SQL functions
and Spark ML run; no Python leaves the machine that starts the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import new_name, new_work_dir

_KEY_CHARACTER = "[A-Za-z0-9_+/.@~-]"
_SEPARATOR = "[^A-Za-z0-9_+/.@~-]+"

#: Names of variables and settings that hold credentials.
_CREDENTIAL_NAMES = "(?i:secret|token|passw(?:or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential)"
#: A credential's name up to its value. Without a sign between them, only values unlike words count.
_NAMED = (
    f"{_KEY_CHARACTER}*?{_CREDENTIAL_NAMES}[0-9]*[\"']?"
    r"(?:\s*+(?:=>|:=|={1,3}+|:{1,2}+)\s*+|(?:\s+is)?\s++(?=\S*[0-9$%&*#^])(?=\S{4}))"
)
_QUOTED = r""""(?:[^"\\\n]++|\\.)++"|'(?:[^'\\\n]++|\\.)++'"""
_PIECE = rf"{_NAMED}(?:{_QUOTED}|\S+)|{_KEY_CHARACTER}+"
#: Names of values that look random but are public.
_PUBLIC_NAMES = r"(?i)(sha1|sha256|md5|checksum|digest|commit|revision|uuid|etag|isbn)"

FEATURES = [
    "length", "digits", "upper", "symbols", "changes", "variety", "hexadecimal", "covered",
    "path", "address", "credential_near", "public_near", "assigned", "quoted",
]
REPLACEMENT = "<secret>"
#: Runs of this length are candidates without a name.
_LONG = 12
#: In a large corpus, any few letters stand together in some documents; words do in more.
_WORD_SHARE = 1e-5
_PARTS = 16


def find_candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: ``id``, ``text_key`` (the text's hash), ``place``, ``value``, ``before``, ``after``.

    ``place`` counts the pieces of the text from 0: runs, and names with their values. A
    named value's long runs are candidates as well. ``before`` joins the three pieces before
    the candidate and its name, if it has one; ``after`` is the next piece. Texts without
    candidates have no row.
    """
    text = F.col(text_col).cast("string")
    piece = F.get("pieces", F.col("place"))
    name = F.regexp_extract("piece", rf"^{_NAMED}[\"']?", 0)
    value = F.regexp_replace(F.expr("substring(piece, length(name) + 1)"), F.lit(r"[\"',;)\]}]+$"), F.lit(""))
    runs = F.filter(F.split("piece_value", _SEPARATOR), lambda run: F.length(run) >= _LONG)
    return (
        documents.select(F.col(id_col).alias("id"), text.alias("text")).where(_may_hold_candidates(F.col("text")))
        .select("id", F.xxhash64("text").alias("text_key"), F.regexp_extract_all("text", F.lit(_PIECE), F.lit(0)).alias("pieces"))
        .select("id", "text_key", "pieces", F.explode(F.filter(
            F.transform("pieces", lambda piece, i: F.when(_may_hold_candidates(piece), i)),
            lambda i: i.isNotNull())).alias("place"))
        .withColumn("piece", piece).withColumn("name", name).withColumn("piece_value", value)
        .withColumn("value", F.explode(F.array_distinct(F.concat(
            F.when((F.col("name") != "") & F.col("piece_value").rlike("[A-Za-z0-9]"), F.array("piece_value"))
            .otherwise(F.array().cast("array<string>")), runs))))
        .select("id", "text_key", "place", "value",
                F.concat_ws(" ", F.slice("pieces", F.greatest(F.col("place") - 2, F.lit(1)), F.least(F.col("place"), F.lit(3))),
                            F.when(F.col("name") != "", F.col("name"))).alias("before"),
                F.coalesce(F.get("pieces", F.col("place") + 1), F.lit("")).alias("after"))
    )


def _may_hold_candidates(text: Column) -> Column:
    return F.coalesce(text.rlike(f"{_KEY_CHARACTER}{{{_LONG}}}|{_CREDENTIAL_NAMES}"), F.lit(False))


def _with_features(candidates: DataFrame, documents: DataFrame, text_col: str, min_documents: int) -> DataFrame:
    """Add ``FEATURES``.

    A dictionary word stands in ``min_documents`` documents and ``_WORD_SHARE`` of the corpus,
    and not only in copies of one text: those would turn the letters of their own secret into words.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0)))
    parts = candidates.select("value", F.explode(words).alias("word")).distinct()
    text = F.col(text_col).cast("string")
    corpus = documents.select(F.count("*")).scalar()
    dictionary = (
        documents.select(F.xxhash64(text).alias("key"), F.explode(F.array_distinct(F.split(F.lower(text), "[^a-z]+"))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("documents"), F.min("key").alias("first"), F.max("key").alias("last"))
        .where((F.col("documents") >= F.greatest(F.lit(min_documents), corpus * _WORD_SHARE)) & (F.col("first") != F.col("last")))
    )
    covered = parts.join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    length = F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / length

    features = {
        "length": length,
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "symbols": share("[^A-Za-z0-9]"),
        "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.least(length, F.lit(64)),
        "hexadecimal": F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "covered": F.least(F.coalesce("covered", F.lit(0)) / length, F.lit(1.0)),
        "path": F.col("value").rlike(r"/.*/|^[./~]|\.[a-z]{1,4}$"),
        "address": F.col("value").contains("@"),
        "credential_near": F.col("before").rlike(_CREDENTIAL_NAMES),
        "public_near": F.col("before").rlike(_PUBLIC_NAMES),
        "assigned": F.col("before").rlike(r"[=:>]\s*[\"']?$"),
        "quoted": F.col("before").rlike("[\"']$"),
    }
    # A frequent value's candidates are dealt over several tasks, each with a copy of its coverage.
    dealt = candidates.withColumn("_part", F.monotonically_increasing_id() % _PARTS)
    covered = covered.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_PARTS - 1).cast("bigint"))))
    return (
        dealt.join(covered, ["value", "_part"], "left").drop("_part")
        .withColumns({k: v.cast("double") for k, v in features.items()})
    )


def _named_credential() -> Column:
    wordlike = F.when(F.col("assigned") == 1, (F.col("covered") > 0.99) & (F.col("quoted") == 0)).otherwise(F.col("covered") >= 0.5)
    return (
        (F.col("credential_near") == 1) & (F.col("public_near") == 0) & (F.col("address") == 0)
        & (F.col("length") >= 4) & ~wordlike
    )


def label_by_name(candidates: DataFrame) -> DataFrame:
    """Label findings by the names before them: 1 after a credential's name, else 0.

    Values of under four characters, plain words without quotes, and runs of words that
    only stand near such a name get 0.
    Meant for a corpus without reviewed findings. Each finding is given twice, once with
    its neighbours hidden, so that the forest also learns what a credential looks like.
    """
    labelled = candidates.withColumn("label", _named_credential().cast("double"))
    hidden = labelled.withColumns({k: F.lit(0.0) for k in ("credential_near", "public_near", "assigned", "quoted")})
    return labelled.union(hidden)


def scan_secrets(
    documents: DataFrame,
    findings: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 3,
    max_training_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Judge every candidate of all texts.

    ``findings`` holds reviewed findings as ``value``, ``before``, ``after`` and ``label``
    (1 for a secret); without it, ``label_by_name`` labels the candidates themselves. The
    forest is trained on at most ``max_training_rows`` findings of each kind (secrets, others
    with digits, others without), picked by hash; all kinds weigh the same. If one of the labels is missing, the label rule itself decides.

    Returns ``id_col``, ``text_key``, ``place``, ``value``, ``probability`` and
    ``is_secret``, one row per candidate. Rows repeat as their documents do; NULL and
    empty texts have none. Other columns are ignored.
    """
    path = f"{new_work_dir(documents.sparkSession, 'secrets')}/candidates"
    find_candidates(documents, id_col, text_col).write.parquet(path)
    candidates = documents.sparkSession.read.parquet(path)
    judged = _with_features(candidates, documents, text_col, min_documents).checkpoint()
    if findings is None:
        labelled = label_by_name(judged)
    else:
        labelled = _with_features(findings, documents, text_col, min_documents)

    # Long words outnumber all other candidates; they must not drown numbers and addresses.
    kind = F.when(F.col("label") == 1, 2).otherwise((F.col("digits") > 0).cast("int"))
    labelled = labelled.select(
        "label", *FEATURES, kind.alias("kind"), F.xxhash64(F.lit(seed), "value", "before").alias("pick"))
    samples = [labelled.where(F.col("kind") == k).orderBy("pick", *FEATURES).limit(max_training_rows) for k in range(3)]
    training = reduce(DataFrame.union, samples).checkpoint()
    counts = {row["kind"]: row["count"] for row in training.groupBy("kind").count().collect()}
    if 2 in counts and len(counts) > 1:
        weight = F.element_at(F.create_map(*(
            F.lit(x) for k, n in counts.items() for x in (k, sum(counts.values()) / len(counts) / n))), F.col("kind"))
        forest = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(numTrees=30, maxDepth=6, weightCol="weight", seed=seed, probabilityCol="chances"),
        ]).fit(training.withColumn("weight", weight))
        judged = forest.transform(judged).withColumn("probability", vector_to_array("chances")[1])
    else:
        judged = judged.withColumn("probability", _named_credential().cast("double"))
    return judged.select(F.col("id").alias(id_col), "text_key", "place", "value", "probability",
                         (F.col("probability") >= 0.5).alias("is_secret"))


def redact_secrets(documents: DataFrame, findings: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every secret of ``scan_secrets`` in the texts by ``<secret>``; all rows and columns stay.

    A secret is hidden wherever it stands by itself, not inside a longer word. Only texts that
    may hold candidates are joined with the findings; the others pass through as they are.
    """
    key, found = new_name("text_key"), new_name("secrets")  # whatever the documents' columns are called
    secrets = (
        findings.where("is_secret").groupBy(F.col("text_key").alias(key))
        .agg(F.array_sort(F.collect_set(F.struct((-F.length("value")).alias("order"), "value"))).alias(found))
    )
    text = F.col(text_col).cast("string")
    may_hold = _may_hold_candidates(text)

    def alone(value: Column) -> Column:
        literal = F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
        return F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), literal, F.lit(r"\E(?![A-Za-z0-9])"))

    cleaned = F.aggregate(
        F.coalesce(f"{found}.value", F.array().cast("array<string>")), text,
        lambda sofar, value: F.regexp_replace(sofar, alone(value), F.lit(REPLACEMENT)))
    return (
        documents.where(may_hold).withColumn(key, F.xxhash64(text)).join(secrets, key, "left")
        .withColumn(text_col, cleaned).select(documents.columns)
        .union(documents.where(~may_hold))
    )
