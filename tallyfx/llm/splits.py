"""Repeatable splits of documents into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True where crc32 of the id's text leaves ``fold`` when divided by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
