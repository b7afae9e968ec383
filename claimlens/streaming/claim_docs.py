"""Conforming nested claim documents that arrive as a stream.

Documents are de-duplicated on ``record_id`` by Spark's streaming
de-duplication, whose state lives in the query's checkpoint, so a document
delivered again (after a restart or twice by the source) is written once.
Each batch's conformed rows are written under the batch id, so a replayed
batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions import records
from claimlens.sources import declared as D
from claimlens.streaming.common import drain, read_batches, write_batch


def claim_docs_stream(spark: SparkSession, stream: DataFrame, spec: dict, table: str,
                      checkpoint: str) -> None:
    """Append each new document, conformed to the nested claim-record spec, to
    ``table`` (a Parquet folder)."""
    fields = [{"name": "record_id", "type": "INTEGER", "mode": "REQUIRED"}] + spec["schema"]
    unique = stream.dropDuplicates(["record_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        conformed = D.require_not_null(D.conform(records.claim_records(batch), fields),
                                       fields[:1], table)
        write_batch(conformed, table, batch_id)

    drain(unique, process, checkpoint)


def read_claim_docs(spark: SparkSession, table: str, spec: dict) -> DataFrame:
    from claimlens.functions.types import struct_type

    fields = [{"name": "record_id", "type": "INTEGER"}] + spec["schema"]
    schema = struct_type(fields, with_comments=False)
    schema = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return read_batches(spark, table, schema)
