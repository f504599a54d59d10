"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes holds texts that were added (sign 1) or taken away (sign -1); a revised
text is both, its old form taken away and its new form added. A batch is reduced to one small
table of signed sums and published under its name in one move. Publishing a name again
changes nothing, so a batch that may or may not have been committed is simply sent again.
Totals are the sums over all published batches; no text is counted twice.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starvault.llm.tokens import DEFAULT_TOKENIZER, WordTokens, tokenizer_json
from starvault.session import new_run_folder
from starvault.sinks import files

KEYS = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def token_count(text: Column | str, json: str) -> Column:
    """The number of tokens in a text; 0 for a null or empty one."""
    return F.arrow_udf(lambda column: pa.array(WordTokens.of(json).counts(column)), "bigint")(text)


class TokenRollup:
    """Published batches of signed sums under one folder, which all executors can reach."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str | None = None, version: str = DEFAULT_TOKENIZER):
        self.spark, self.folder, self.version = spark, folder.rstrip("/"), version
        self.json = tokenizer_json(tokenizer)
        files.make_dirs(spark, f"{self.folder}/batches")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Publish a batch of changes (text, source, lang, sign); False if its name is published already.

        Null sources and languages are groups of their own, a null sign counts as nothing.
        """
        target = f"{self.folder}/batches/{batch}"
        if files.exists(self.spark, target):
            return False
        counted = changes.select("source", "lang", F.lit(self.version).alias("tokenizer"), F.coalesce(F.col("sign").cast("bigint"), F.lit(0)).alias("sign"), token_count("text", self.json).alias("n"))
        sums = counted.groupBy(*KEYS).agg(F.coalesce(F.sum("sign"), F.lit(0)).alias("n_docs"), F.coalesce(F.sum(F.col("sign") * F.col("n")), F.lit(0)).alias("n_tokens"))
        draft = f"{self.folder}/drafts-{new_run_folder(self.spark, batch).rpartition('/')[2]}"
        sums.write.parquet(draft)
        files.rename(self.spark, draft, target)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens for each source, language and tokenizer that still has documents."""
        try:
            batches = self.spark.read.schema(SCHEMA).parquet(f"{self.folder}/batches/*")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMA)
        summed = batches.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return summed.where("n_docs <> 0 or n_tokens <> 0")
