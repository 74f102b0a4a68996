"""Keep token totals by source, language and tokenizer up to date from changes alone.

Totals are sums of signed contributions: an inserted document adds its counts, a deleted
one takes them away, a revised one does both. Each batch of changes is summed once and
appended to a ledger; totals never need the documents again.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files of byte-level BPE vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_KEYS = ["source", "lang", "tokenizer"]
_SUMS = ["documents", "characters", "tokens"]


def with_token_counts(documents: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: how many tokens a text has under a ``.tiktoken`` rank file. NULL texts have 0.

    Special tokens in a text count as ordinary text. The file is read here and sent along.
    """
    with open(ranks_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lines = (line.split() for line in ranks.value.splitlines() if line)
        encoding = tiktoken.Encoding(
            "counts", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})
        for column in columns:
            yield pa.array([len(encoding.encode_ordinary(x.as_py() or "")) for x in column], pa.int64())

    return documents.withColumn("tokens", F.arrow_udf(count, "bigint")(F.col(text_col).cast("string")))


class TokenTotals:
    """A ledger of committed batches under one folder.

    A batch counts once however often it is sent: its sums are appended first, then a
    commit that names them, and only the first commit of a batch is read. A run that stops
    between the two leaves sums that nothing names.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _commits(self) -> DataFrame:
        commits = self._table("commits", "batch string, attempt string, committed timestamp")
        return commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed", "attempt")).alias("attempt"))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add one batch of changes; returns whether it was new.

        ``changes`` holds ``source``, ``lang``, ``tokenizer``, ``text``, ``tokens`` and
        ``sign``: 1 for a document that came, -1 for one that went. A revised document is
        one row of each. A NULL sign counts as 1; NULL keys form groups of their own.
        """
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        sign = F.coalesce("sign", F.lit(1))
        (
            changes.groupBy(_KEYS)
            .agg(F.sum(sign).cast("bigint").alias("documents"),
                 F.sum(sign * F.coalesce(F.char_length("text"), F.lit(0))).cast("bigint").alias("characters"),
                 F.sum(sign * F.coalesce("tokens", F.lit(0))).cast("bigint").alias("tokens"))
            .select(F.lit(attempt).alias("attempt"), *_KEYS, *_SUMS)
            .write.mode("append").parquet(f"{self.path}/deltas")
        )
        self.spark.range(1).select(
            F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed"),
        ).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents, characters and tokens by source, language and tokenizer; emptied groups go."""
        deltas = self._table(
            "deltas", "attempt string, source string, lang string, tokenizer string, "
            "documents bigint, characters bigint, tokens bigint")
        return (
            deltas.join(self._commits(), "attempt").groupBy(_KEYS).agg(*(F.sum(x).alias(x) for x in _SUMS))
            .where("documents != 0 or characters != 0 or tokens != 0")
        )
