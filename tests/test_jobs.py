"""Tests that batch jobs are safe to rerun and resume after a failure."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from bedspan import cli
from bedspan.jobs.ingest import Ingestion
from bedspan.jobs.prepare import TrainingTable
from bedspan.jobs.promote import ModelRegistry
from bedspan.jobs.upsert import TrainingStays
from bedspan.models.svm import SvmParams
from bedspan.operators.cleaning import label_valid_stays
from bedspan.plans.incremental import UPSERT_TRAINING_STAYS_SQL
from bedspan.sources import keyed
from bedspan.sources.folders import ScratchFolder, new_work_folder_path
from bedspan.sources.tables import read_table, table_path
from bedspan.streaming import runner
from tests.samples import make_export_line, make_export_text, generate_learnable_stays
from tests.support import (
    assert_results_equal,
    make_df,
    parse_utc_timestamp,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("exports")
    (folder / "stays.csv").write_text(
        make_export_text(generate_learnable_stays(400)), encoding="utf-8"
    )
    return str(folder)


def test_cli_classifies_exports_then_scores_admissions(
    spark, export_dir, odd_dir, tmp_path, capsys, monkeypatch
):
    # The full grid search is tested separately.
    classify_with_fixed_params = partial(
        cli.classify_exports, grid=[SvmParams(0.1, True)]
    )
    monkeypatch.setattr(cli, "classify_exports", classify_with_fixed_params)
    output_dir = str(tmp_path / "output")
    scored_dir = str(tmp_path / "scored")
    options = ["--encode-from-train", "--vocab-size", "20", "--show-stages"]
    cli.main(["classify", export_dir, output_dir, *options])
    stdout = capsys.readouterr().out
    assert (
        stdout.index("one_hot")
        < stdout.index("assembled")
        < stdout.index("than 70 days")
    )
    assert spark.read.parquet(f"{output_dir}/report").first().accuracy_pct > 80
    for _ in range(2):
        cli.main(["score", table_path(odd_dir, "admissions"), output_dir, scored_dir])
    assert spark.read.parquet(scored_dir).count() == 60


def test_cli_writes_query_output(spark, odd_dir, tmp_path):
    cli.main(["query", "preview_stays", odd_dir, "--output", str(tmp_path / "preview")])
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 100


def test_cli_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "preview_stays\n    The first hundred valid stays" in capsys.readouterr().out


def test_rerunning_prepare_overwrites_vectors_and_layout(spark, export_dir, tmp_path):
    table = TrainingTable(spark, str(tmp_path))
    table.prepare(export_dir)
    n_rows = table.vectors().count()
    layout = table.layout()
    table.prepare(export_dir, vocab_size=2)
    assert table.vectors().count() == n_rows and table.layout() == layout.truncated(2)
    assert table.vectors().first().features.size == table.layout().width
    assert spark.read.parquet(str(tmp_path)).count() == n_rows


def test_ingestion_processes_backlog_in_bounded_batches(spark, tmp_path, monkeypatch):
    (tmp_path / "inbox").mkdir()
    for i in range(3):
        (tmp_path / "inbox" / f"{i}.csv").write_text(f"header\n{make_export_line({})}")
    monkeypatch.setattr(runner, "BATCH_BYTES", 100)
    ingestion = Ingestion(spark, str(tmp_path / "inbox"), str(tmp_path / "tables"))
    ingestion.load_new_files()
    assert (
        ingestion.stays().count()
        == len(list(tmp_path.glob("tables/stays/batch_*")))
        == 3
    )


def test_ingestion_loads_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Synthetic invalid lines, each mapped to its expected rejection reason.
    invalid_lines = {
        "1;2;3": "wrong_width",
        make_export_line({9: "3,5", 18: "0"}): "bad_number",
        make_export_line({18: "301"}): "bad_stay",
    }
    (input_dir / "a +%.csv").write_text(
        "\n".join(["header", make_export_line({}), *invalid_lines])
    )
    ingestion = Ingestion(spark, str(input_dir), str(tmp_path / "tables"))
    ingestion.load_new_files()
    (input_dir / "b.csv").write_text(
        "\n".join(["header", make_export_line({}), make_export_line({})])
    )
    (input_dir / "c.csv").write_text("header")
    ingestion.load_new_files()
    ingestion.load_new_files()
    assert (
        dict(to_sorted_tuples(ingestion.quarantine().drop("file_name")))
        == invalid_lines
    )
    assert to_sorted_tuples(ingestion.account()) == [
        ("a +%.csv", 4, 1, 1, 1, 1, 12),
        ("b.csv", 2, 0, 0, 0, 2, 24),
        ("c.csv", 0, 0, 0, 0, 0, 0),
    ]


def test_registry_promotes_only_more_accurate_versions(spark, learnable_dir, tmp_path):
    stays_df = label_valid_stays(read_table(spark, learnable_dir, "stays"))
    registry = ModelRegistry(spark, str(tmp_path))
    weak_version = registry.train(stays_df.where("label = 4"))
    strong_version = registry.train(stays_df)
    assert registry.in_service() is None
    assert (
        registry.challenge(weak_version, stays_df)
        and registry.in_service() == weak_version
    )
    promoted = [
        registry.challenge(challenger, stays_df)
        for challenger in (strong_version, weak_version, strong_version)
    ]
    assert promoted == [True, False, False]
    assert ModelRegistry(spark, str(tmp_path)).in_service() == strong_version
    assert (
        registry.predict(stays_df, "guess").where("guess = label").count()
        > 0.8 * stays_df.count()
    )
    assert set(
        to_sorted_tuples(
            registry.predict(stays_df, "guess", weak_version).select("guess")
        )
    ) == {(4,)}
    promotion = registry.decisions().where("promoted AND old_version = 1").first()
    assert promotion.old_accuracy < 0.2 and promotion.new_accuracy > 0.8


@pytest.mark.parametrize("compact_after", [2, keyed.COMPACT_AFTER])
def test_upserts_update_delete_and_restore_stays(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", compact_after)
    table = TrainingStays(spark, str(tmp_path))

    def upsert_and_read(
        batch_id: int, day: int, lengths: dict[int, int | None]
    ) -> dict[int, int]:
        received_at = parse_utc_timestamp(f"2023-01-0{day}")
        records = [
            {"id": key, "stay_days": n, "received_at": received_at}
            for key, n in lengths.items()
        ]
        table.apply(make_df(spark, "stays", records), batch_id)
        return dict(to_sorted_tuples(table.current().select("id", "stay_days")))

    assert upsert_and_read(0, day=1, lengths={1: 5, 2: 6, 3: 7}) == {1: 5, 2: 6, 3: 7}
    assert upsert_and_read(1, day=2, lengths={1: 50, 2: None}) == {1: 50, 3: 7}
    assert upsert_and_read(2, day=1, lengths={1: 5, 2: 6}) == {1: 50, 3: 7}
    assert upsert_and_read(3, day=3, lengths={2: 9}) == {1: 50, 2: 9, 3: 7}


@pytest.mark.parametrize("compact_after", [1, keyed.COMPACT_AFTER])
def test_catch_up_applies_late_records_with_equal_or_earlier_timestamps(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", compact_after)
    records = [
        {
            "id": key,
            "stay_days": stay_days,
            "received_at": parse_utc_timestamp(f"2023-01-0{day}"),
        }
        for key, stay_days, day in [(1, 5, 2), (2, 6, 3), (2, 80, 3), (3, 9, 1)]
    ]
    table = TrainingStays(spark, str(tmp_path))
    for n_received in (2, 4, 4):
        table.catch_up(make_df(spark, "stays", records[:n_received]))
    assert dict(to_sorted_tuples(table.current().select("id", "stay_days"))) == {
        1: 5,
        2: 80,
        3: 9,
    }


def test_upserts_resume_from_failed_batch(spark, odd_dir, tmp_path, monkeypatch):
    stays_df = read_table(spark, odd_dir, "stays")
    original_apply = TrainingStays.apply
    attempts = []

    def fail_on_second_call(table, batch, batch_id):
        attempts.append(batch_id)
        if len(attempts) == 2:
            raise OSError("disk lost")
        original_apply(table, batch, batch_id)

    monkeypatch.setattr(TrainingStays, "apply", fail_on_second_call)
    with pytest.raises(OSError, match="disk lost"):
        TrainingStays(spark, str(tmp_path)).catch_up(stays_df)
    table = TrainingStays(spark, str(tmp_path))
    table.catch_up(stays_df, n_batches=2)
    assert min(attempts[1:]) > attempts[0]
    expected = run_sql(odd_dir, UPSERT_TRAINING_STAYS_SQL)
    assert_results_equal(table.current().select(*expected.column_names), expected)
    assert_results_equal(table.quarantine(), stays_df.where("id IS NULL"))


def test_scratch_folder_cleanup_preserves_parent(spark):
    with ScratchFolder(spark, "trial") as scratch:
        table_dir = Path(scratch.new_path())
        spark.range(1).write.parquet(str(table_dir))
    assert not table_dir.parent.exists() and table_dir.parent.parent.exists()


def test_work_folders_are_under_checkpoint_dir(spark):
    assert new_work_folder_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_work_folders_require_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        new_work_folder_path(SimpleNamespace(conf={}, sparkContext=context), "trial")
