"""One spelling per label.

Producers spell a city, category or payment method in many ways. Spellings that
differ only in case, surrounding white space or Unicode form (composed or
decomposed accents) are one label, written as its most frequent spelling.
Normalizing runs on distinct spellings only, never on every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def normalized(spellings: DataFrame) -> DataFrame:
    """Adds ``member``, the form that all ``spelling`` of one label share; a null has none."""

    @F.pandas_udf("string")
    def member(texts: pd.Series) -> pd.Series:
        def shared(text: str | None) -> str | None:
            if text is None:
                return None
            # Lowering can leave an accent apart from its letter, so compose last.
            return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text.strip()).lower())

        return texts.map(shared)

    return spellings.withColumn("member", member("spelling"))


def count_spellings(rows: DataFrame, column: str) -> DataFrame:
    """``spelling, member, rows``: each distinct non-null text of a column and how often it occurs."""
    counted = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling"))
    return normalized(counted.agg(F.count("*").alias("rows")))


def preferred(spellings: DataFrame) -> DataFrame:
    """``spellings`` with each member's ``label``: its most frequent spelling.

    Ties go to the smaller text by code point. Expects one row per spelling.
    """
    best = Window.partitionBy("member").orderBy(F.col("rows").desc(), "spelling")
    return spellings.withColumn("label", F.first("spelling").over(best))
