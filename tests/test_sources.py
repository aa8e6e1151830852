"""Inputs are checked against their declared schemas; ingestion lands only
valid, new rows and quarantines the rest (all rows made up for the tests)."""

import tempfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storepulse.sources import ingest
from storepulse.sources.schemas import NPS_RESPONSES
from storepulse.sources.tables import SchemaMismatch, read_table

ARROW_TYPES = {"LongType()": pa.int64(), "StringType()": pa.string(), "TimestampNTZType()": pa.timestamp("us")}


def arrow_schema(extra=None, override=None):
    fields = [(f.name, (override or {}).get(f.name, ARROW_TYPES[repr(f.dataType)])) for f in NPS_RESPONSES.fields]
    return pa.schema(fields + (extra or []))


def answer(i, score=5, received=datetime(2026, 1, 2, 10), **extra):
    row = {
        "id": i, "external_id": None if i is None else 10 + i, "journey": "physical_store", "store_ref": "12", "customer_ref": 1, "reason": "Fila",
        "classification": "detractor", "comment": None, "score": score, "survey_answered_at": datetime(2026, 1, 2, 9),
        "order_created_at": datetime(2026, 1, 1), "received_at": received,
    }
    row.update(extra)
    return row


def test_wrong_column_type_is_rejected(spark):
    folder = Path(tempfile.mkdtemp(prefix="wrong-type-"))
    schema = arrow_schema(override={"customer_ref": pa.string()})
    pq.write_table(pa.Table.from_pylist([answer(1, customer_ref="1")], schema), folder / "nps_responses.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(folder), "nps_responses")


def test_ingest_rejects_extra_columns(spark):
    folder = Path(tempfile.mkdtemp(prefix="extra-col-"))
    schema = arrow_schema(extra=[("note", pa.string())])
    pq.write_table(pa.Table.from_pylist([answer(1, note="x")], schema), folder / "answers.parquet")
    with pytest.raises(SchemaMismatch):
        ingest.ingest(spark, str(folder / "answers.parquet"), tempfile.mkdtemp(prefix="landing-"))


def test_ingest_quarantines_and_is_idempotent(spark):
    folder = Path(tempfile.mkdtemp(prefix="raw-"))
    rows = [answer(1), answer(1), answer(2, score=11), answer(3, received=None), answer(None), answer(4, score=None)]
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema()), folder / "batch1.parquet")
    root = tempfile.mkdtemp(prefix="landing-")
    first = ingest.ingest(spark, str(folder / "batch1.parquet"), root)
    assert first == {ingest.LANDED_TABLE: 2, ingest.QUARANTINE_TABLE: 3}
    assert sorted(r.rule for r in ingest.quarantined_responses(spark, root).collect()) == [
        "null_id", "null_received_at", "score_out_of_range"
    ]
    again = ingest.ingest(spark, str(folder / "batch1.parquet"), root)
    assert again == {ingest.LANDED_TABLE: 0, ingest.QUARANTINE_TABLE: 0}
    # A superset adds only its new row.
    pq.write_table(pa.Table.from_pylist(rows + [answer(5)], arrow_schema()), folder / "batch2.parquet")
    more = ingest.ingest(spark, str(folder / "batch2.parquet"), root)
    assert more[ingest.LANDED_TABLE] == 1
    assert sorted(r.id for r in ingest.landed_responses(spark, root).collect()) == [1, 4, 5]
