"""Text helpers: Unicode normalization, trimming and number formatting."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters treated as surrounding white space when cleaning names.
SPACE_AND_TAB = " \t"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


@F.pandas_udf(T.StringType())
def _name_key(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v.strip()).lower() if isinstance(v, str) else None)


def nfc(text) -> Column:
    """Unicode NFC form of the text (Arrow-batched; apply to distinct names)."""
    return _nfc(_col(text))


def name_key(text) -> Column:
    """Surrounding white space removed, NFC, then Unicode default lower case."""
    return _name_key(_col(text))


def trim_space_tab(text) -> Column:
    """Removes leading and trailing spaces and tabs."""
    return F.btrim(_col(text), F.lit(SPACE_AND_TAB))


def one_decimal(x) -> Column:
    """A number written with exactly one decimal, point separator, no grouping.

    Rounds half up; null stays null.
    """
    return F.round(_col(x).cast("decimal(38,6)"), 1).cast("decimal(38,1)").cast("string")
