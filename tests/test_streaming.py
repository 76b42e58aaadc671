"""Tests for exactly-once stream processing under late data, duplicates, restarts and failures."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from bedspan.plans import incremental
from bedspan.sources.tables import read_table, table_path
from bedspan.streaming.admissions import AdmissionPredictions, LabelledAdmissions
from bedspan.streaming.exports import PreparedExports
from bedspan.streaming.learning import StreamingVocabulary
from bedspan.streaming.monitoring import MissingMeasures, WeeklyAccuracy
from bedspan.streaming.runner import (
    replay_by_quarter,
    replay_table,
    start_foreach_batch,
)
from tests.support import to_sorted_tuples

JOBS = {
    PreparedExports: (["stay_export_lines"], incremental.STREAM_PREPARE_EXPORTS_SQL),
    AdmissionPredictions: (["admissions"], incremental.STREAM_SCORE_ADMISSIONS_SQL),
    LabelledAdmissions: (
        ["admissions", "discharges"],
        incremental.STREAM_LABEL_ADMISSIONS_SQL,
    ),
    WeeklyAccuracy: (["forecasts"], incremental.STREAM_WEEKLY_ACCURACY_SQL),
    MissingMeasures: (["admissions"], incremental.STREAM_MISSING_MEASURES_SQL),
    StreamingVocabulary: (["stays"], incremental.STREAM_CODE_VOCABULARY_SQL),
}


def deliver_random_half(
    data_dir: str, table_names: list[str], landing_dir: Path, half_index: int
) -> None:
    """Write a random half of each table so duplicates span batches and rows arrive out of order."""
    for name in table_names:
        table = pq.read_table(table_path(data_dir, name))
        row_indices = np.random.default_rng(0).permutation(table.num_rows)[
            half_index::2
        ]
        (landing_dir / name).mkdir(exist_ok=True)
        pq.write_table(
            table.take(row_indices), landing_dir / name / f"{half_index}.parquet"
        )


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings("spark.sql.shuffle.partitions", 2)


def test_replay_table_emits_batches_in_stored_order(spark, odd_dir, tmp_path):
    batches = []

    def collect_batch(batch_df, batch_id):
        batches.append(
            [
                record_id
                for (record_id,) in to_sorted_tuples(batch_df.select("record_id"))
            ]
        )

    start_foreach_batch(
        replay_table(spark, odd_dir, "stays"), collect_batch, str(tmp_path)
    ).awaitTermination()
    assert len(batches) == 3 and sum(batches, []) == list(range(1, 401))


def test_replay_by_quarter_is_independent_of_file_layout(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "stays").repartition(7).write.parquet(
        table_path(tmp_path, "stays")
    )
    batches = []

    def collect_batch(batch_df, batch_id):
        arrivals = [
            arrival for (arrival,) in to_sorted_tuples(batch_df.select("received_at"))
        ]
        batches.append(
            [(arrival.year, (arrival.month + 2) // 3) for arrival in arrivals]
        )

    for stream in replay_by_quarter(spark, str(tmp_path), "stays"):
        start_foreach_batch(
            stream, collect_batch, str(tmp_path / "job")
        ).awaitTermination()
    quarters = [(1969, 4), (2022, 4), (2023, 1), (2023, 2), (2023, 4)]
    assert list(map(set, batches)) == [{quarter} for quarter in quarters]
    assert sum(map(len, batches)) == 400
