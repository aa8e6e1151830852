"""Streams processed in several micro-batches and across restarts end with
the same tables as the batch jobs over the whole input."""

import tempfile
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bags import bag
from storepulse import jobs
from storepulse.config import NpsConfig
from storepulse.plans import consolidated as consolidated_plan
from storepulse.plans.customers import customer_trailing_spend
from storepulse.plans.responses import clean_store_responses
from storepulse.sources.schemas import NPS_RESPONSES, SALES_TRANSACTIONS
from storepulse.sources.tables import read_sources, read_table
from storepulse.streaming import jobs as streams


def split_into(source: Path, table: str, parts: int, target: Path, only: range | None = None) -> None:
    """Cut a table into ``parts`` files in stored row order; write the
    slices in ``only`` (all by default)."""
    rows = pq.read_table(source / f"{table}.parquet")
    step = -(-rows.num_rows // parts)
    for i in only if only is not None else range(parts):
        pq.write_table(rows.slice(i * step, step), target / f"{table}-{i:05d}.parquet")


@pytest.fixture()
def landing(tmp_path_factory):
    return Path(tempfile.mkdtemp(prefix="landing-"))


def test_answer_stream_restarts_without_loss_or_doubles(spark, data_root, landing):
    source = data_root / "sf0.01"
    split_into(source, "nps_responses", 3, landing, only=range(2))
    root = streams.run_answer_tables(spark, str(landing), max_files_per_trigger=1)
    # The last file arrives after the first run has stopped.
    split_into(source, "nps_responses", 3, landing, only=range(2, 3))
    streams.run_answer_tables(spark, str(landing), max_files_per_trigger=1)
    # A third run finds nothing new and must leave the tables as they are.
    streams.run_answer_tables(spark, str(landing), max_files_per_trigger=1)

    expected = clean_store_responses(read_table(spark, str(source), "nps_responses"))
    got = streams.read_output(spark, root, "clean_answers")
    assert bag(got.collect()) == bag(expected.collect())
    # The daily table, recounted per touched day, equals a full recount.
    from storepulse.operators.counts import class_counts, with_nps

    daily = with_nps(class_counts(expected, ["ref_date"]), band=False).select("ref_date", "promoters", "neutrals", "detractors", "nps")
    assert bag(streams.read_output(spark, root, "daily_nps").collect()) == bag(daily.collect())


def test_a_batch_stopped_between_two_tables_runs_again_in_full(spark, landing, monkeypatch):
    """Made-up answers: a re-answer moves order 1 from 2 March to 3 March; the
    batch that brings it stops before its second table is written."""
    from datetime import datetime

    from storepulse.sources import store
    from storepulse.sources.schemas import NPS_RESPONSES

    def land(name, i, order, day):
        values = dict(id=i, external_id=order, journey="physical", store_ref="7", customer_ref=1, reason="Fila", classification="promoter", score=9,
                      survey_answered_at=datetime(2026, 3, day), order_created_at=datetime(2026, 3, 1), received_at=datetime(2026, 3, day))
        row = tuple(values.get(f.name) for f in NPS_RESPONSES.fields)
        out = tempfile.mkdtemp(prefix="answers-")
        spark.createDataFrame([row], NPS_RESPONSES).coalesce(1).write.mode("append").parquet(out)
        pq.write_table(pq.read_table(next(Path(out).glob("*.parquet"))), landing / f"nps_responses-{name}.parquet")

    land("0", 1, 1, 2)
    land("1", 2, 2, 2)
    streams.run_answer_tables(spark, str(landing))
    land("2", 3, 1, 3)
    write = store.replace_table

    def stops(spark, df, root, table, **options):
        if table == "daily_nps":
            raise RuntimeError("stopped")
        return write(spark, df, root, table, **options)

    monkeypatch.setattr(store, "replace_table", stops)
    with pytest.raises(Exception, match="stopped"):
        streams.run_answer_tables(spark, str(landing))
    monkeypatch.setattr(store, "replace_table", write)
    root = streams.run_answer_tables(spark, str(landing))
    daily = streams.read_output(spark, root, "daily_nps").orderBy("ref_date").collect()
    assert [(r.ref_date.day, r.promoters) for r in daily] == [(2, 1), (3, 1)]


def test_spend_stream_matches_batch(spark, data_root, landing):
    source = data_root / "sf0.01"
    split_into(source, "sales_transactions", 4, landing)
    root = streams.run_spend_stream(spark, str(landing), max_files_per_trigger=1)
    got = streams.read_output(spark, root, "customer_spend")
    expected = customer_trailing_spend(read_table(spark, str(source), "sales_transactions"))
    assert bag(got.collect()) == bag(expected.collect())


def test_consolidated_stream_matches_batch_except_refresh_time(spark, data_root, landing):
    source = data_root / "odd"
    split_into(source, "nps_responses", 3, landing)
    root = streams.run_consolidated_stream(spark, str(landing), str(source), max_files_per_trigger=1)
    got = streams.read_output(spark, root, "consolidated").drop("refreshed_at")
    expected = consolidated_plan.consolidate(read_sources(spark, str(source)), NpsConfig()).drop("refreshed_at")
    assert bag(got.collect()) == bag(expected.collect())


def test_alert_windows_rule(spark):
    # Built rows: one store-day with 5 answers of which 3 detractors, one
    # with 4 answers only; made up for the test.
    units = spark.createDataFrame(
        [(1, "2026-01-05", i, i < 3, "2026-01-05 10:00:00") for i in range(5)]
        + [(2, "2026-01-05", i, True, "2026-01-05 10:00:00") for i in range(4)]
        + [(None, None, None, None, "2026-01-09 00:00:00")],
        "store_id bigint, day string, id bigint, is_detractor boolean, last_received string",
    ).select("store_id", F.to_date("day").alias("day"), "id", "is_detractor", F.col("last_received").cast("timestamp_ntz"))
    rows = streams.alert_windows(units).collect()
    assert [(r.store_id, r.answers, r.detractors) for r in rows] == [(1, 5, 3)]


def test_alerts_are_published_once_when_their_day_closes(spark, landing):
    """Made-up answers: store 9 gets five detractors on 2026-03-02; the day
    closes once an answer received after 2026-03-05 00:00 arrives."""
    import pyarrow as pa
    from datetime import datetime

    from storepulse.sources.schemas import NPS_RESPONSES

    def answer(i, received):
        return {
            "id": i, "external_id": 1000 + i, "journey": "physical_store", "store_ref": "9", "customer_ref": 1,
            "reason": "Fila", "classification": "detractor", "comment": None, "score": 2,
            "survey_answered_at": datetime(2026, 3, 2, 12), "order_created_at": datetime(2026, 3, 1), "received_at": received,
        }

    schema = pa.schema([(f.name, pa.timestamp("us") if "Timestamp" in str(f.dataType) else pa.int64() if "Long" in str(f.dataType) else pa.string())
                        for f in NPS_RESPONSES.fields])
    first = [answer(i, datetime(2026, 3, 2, 13)) for i in range(5)]
    pq.write_table(pa.Table.from_pylist(first, schema), landing / "nps_responses-00000.parquet")
    root = streams.run_detractor_alerts(spark, str(landing))
    assert streams.read_output(spark, root, "alerts", streams.ALERTS).count() == 0
    closing = [answer(10, datetime(2026, 3, 5, 1))]
    pq.write_table(pa.Table.from_pylist(closing, schema), landing / "nps_responses-00001.parquet")
    streams.run_detractor_alerts(spark, str(landing))
    alerts = streams.read_output(spark, root, "alerts", streams.ALERTS).collect()
    # The closing answer was received too late for its day and is ignored.
    assert [(r.store_id, str(r.day), r.answers, r.detractors) for r in alerts] == [(9, "2026-03-02", 5, 5)]


def test_arrival_monitor_over_several_batches_matches_reference_sql(spark, data_root, landing):
    from bags import diff, duckdb_rows
    from storepulse.plans import reference_sql

    source = data_root / "odd"
    split_into(source, "nps_responses", 3, landing)
    root = streams.run_arrival_monitor(spark, str(landing), max_files_per_trigger=1)
    got = streams.read_output(spark, root, "arrivals")
    cols, rows = duckdb_rows(source, reference_sql.query("late_arrival_monitor"))
    problem = diff(got.collect(), got.columns, cols, rows)
    assert not problem, problem


def as_folder(spark, rows: list[dict], schema, path: Path) -> None:
    """Write a table as a folder of several files."""
    values = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(values, schema).repartition(3).write.parquet(str(path))


def test_spend_of_a_table_stored_as_a_folder(spark, landing):
    """Made-up order lines: two for each of three orders."""
    from decimal import Decimal

    lines = [dict(order_id=str(i // 2), order_date=datetime(2026, 9, 1), order_line_total_value=Decimal(i), customer_cpf=f"{i // 4:011d}1") for i in range(6)]
    as_folder(spark, lines, SALES_TRANSACTIONS, landing / "sales_transactions.parquet")
    got = jobs.customer_spend_stream(spark, str(landing)).collect()
    assert got and bag(got) == bag(jobs.customer_trailing_spend(spark, str(landing)).collect())


@pytest.fixture()
def answers_folder(spark, landing) -> str:
    """Made-up answers in a table stored as a folder: orders 0 to 8 are
    answered twice, a day apart."""
    answers = [
        dict(id=i, external_id=i % 9, journey="physical_store", store_ref="7", customer_ref=i % 9, reason="Fila", score=9 - 4 * (i % 2),
             classification=("promoter", "detractor")[i % 2], order_created_at=datetime(2026, 3, 1),
             survey_answered_at=datetime(2026, 3, 2 + i // 9), received_at=datetime(2026, 3, 2 + i // 9, 6))
        for i in range(18)
    ]
    as_folder(spark, answers, NPS_RESPONSES, landing / "nps_responses.parquet")
    return str(landing)


def test_arrivals_of_a_table_stored_as_a_folder(spark, answers_folder):
    got = jobs.late_arrival_monitor(spark, answers_folder).collect()
    assert sorted((r.day.day, r.rows, r.distinct_rows, r.late_rows, r.max_delay_hours) for r in got) == [(2, 9, 9, 0, 6.0), (3, 9, 9, 0, 6.0)]


def test_latest_answers_of_a_table_stored_as_a_folder(spark, answers_folder):
    got = jobs.latest_response_stream(spark, answers_folder).collect()
    assert len(got) == 9 and bag(got) == bag(jobs.clean_store_responses(spark, answers_folder).collect())


def test_consolidated_stream_of_a_table_stored_as_a_folder(spark, data_root, answers_folder):
    lookups = str(data_root / "odd")
    root = streams.run_consolidated_stream(spark, answers_folder, lookups)
    sources = replace(read_sources(spark, lookups), responses=read_table(spark, answers_folder, "nps_responses"))
    got = streams.read_output(spark, root, "consolidated").drop("refreshed_at").collect()
    assert got and bag(got) == bag(consolidated_plan.consolidate(sources, NpsConfig()).drop("refreshed_at").collect())


def test_daily_nps_of_a_table_stored_as_a_folder(spark, answers_folder):
    """The later answers, five promoters and four detractors, count."""
    got = jobs.nps_daily_stream(spark, answers_folder).collect()
    assert (sum(r.promoters for r in got), sum(r.detractors for r in got)) == (4, 5)
