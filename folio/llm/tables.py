"""Reading corpus tables and saving intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import folio
from folio.session import ship_packages, stored

# ASCII white space separates words everywhere in this package.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text, as ``doc_id`` and ``text``; a null text becomes empty.

    Operators start from this, so other columns of the input can have any name.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into the cluster's shared folder and read it back.

    Cuts the lineage of results that several later steps read: a lost executor re-reads
    the files. Each call writes a new folder, left to the cluster's retention policy.
    """
    return stored(df, name, "corpus")


def with_python(df: DataFrame) -> DataFrame:
    """Make this library importable by the Python workers that will process ``df``."""
    ship_packages(df.sparkSession, folio)
    return df
