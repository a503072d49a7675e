"""Removing documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

BROADCAST_BYTES = 16 << 20
_ID_BYTES = 8


def without_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows without one stay.

    The ids are stored and counted first.  Few enough of them are sent to every task, which
    spares shuffling the texts; beyond ``BROADCAST_BYTES`` both sides are shuffled by id.
    """
    shared_dir(docs.sparkSession)
    ids = ids.select("doc_id").distinct().checkpoint()
    if ids.count() * _ID_BYTES <= BROADCAST_BYTES:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
