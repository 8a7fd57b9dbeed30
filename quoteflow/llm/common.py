"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from quoteflow.session import scratch_path

#: What separates words: the space and the five ASCII control characters of white space.
WORD_BREAKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read; a missing text counts as an empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the stored rows, so a lost executor costs one re-read instead of
    the whole computation, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, columns: str, make: Callable[[], Callable[[list[str]], list[tuple]]]) -> DataFrame:
    """One output row per document: ``doc_id`` and the columns a Python function derives from its text.

    ``make`` runs once per task and returns the function, which takes a batch of texts and
    returns one tuple per text.  Rows stream through in Arrow batches; nothing is shuffled.
    """
    rows = id_and_text(docs)
    schema = StructType([rows.schema["doc_id"], *_parse_datatype_string(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            found = function(batch.column(1).to_pylist())
            made = zip(*found) if found else [()] * (len(arrow) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t.type) for x, t in zip(made, list(arrow)[1:]))], schema=arrow)

    return rows.mapInArrow(run, schema)
