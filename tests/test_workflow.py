"""End-to-end tests for workflow outputs and stage reuse on restart."""

from dataclasses import replace

import pytest

from tabreg import (
    EmptySideError,
    InvalidRowsError,
    RunConfig,
    SchemaError,
    Settings,
    run_workflow,
)
from tabreg.cli import main
from tabreg.models.linear import LinearModel
from tabreg.operators import encoding
from tests.comparing import assert_rows

SMALL_MODEL_SETTINGS = Settings(n_trees=3, max_iter=3, max_depth=2)


@pytest.fixture
def source(tmp_path):
    lines = [
        f"{n},{'ab'[n % 2]},{n % 9},,2024-01-01,{10 + 3 * (n % 9) + 5 * (n % 2)}"
        for n in range(80)
    ]
    csv_path = tmp_path / "bills.csv"
    csv_path.write_text(
        "\n".join(
            [
                "id,Tariff Name,usage.gb,fax,day,AvgBill",
                *lines,
                lines[0],
                ",,,,,",
                "99,a,,,,1",
            ]
        )
    )
    return csv_path


@pytest.fixture
def config(source) -> RunConfig:
    return RunConfig(
        str(source),
        settings=SMALL_MODEL_SETTINGS,
        on_invalid="skip",
        drop_empty_predictors=True,
    )


def get_stage_attempts(workflow) -> list[int]:
    return [row.attempt for row in workflow.progress.collect()]


def test_run_returns_reports_and_models_and_restart_reloads_them(spark, config):
    first_run = run_workflow(spark, config)
    exploration = first_run.exploration
    assert_rows(exploration.audit, [(83, 82, 81, 81)])
    assert_rows(
        exploration.numeric.select("column_name", "n_missing", "max"),
        [("usage.gb", 1, 8.0)],
    )
    assert {row.column_name for row in exploration.categories.collect()} == {
        "Tariff Name",
        "fax",
    }
    assert (first_run.n_left_out, dict(first_run.roles.left_out)) == (
        1,
        {"day": "unsupported", "fax": "empty"},
    )
    assert first_run.model_table.filter(
        "id = 4"
    ).first().features.toArray().tolist() == [1, 4]
    assert all(row.r2 > 0.6 for row in first_run.leaderboard.collect())

    second_run = run_workflow(spark, config, first_run.folder)
    assert get_stage_attempts(second_run) == [1] * 8
    assert_rows(second_run.leaderboard, first_run.leaderboard)
    assert list(second_run.models) == ["linear", "glm", "forest", "boosting"]
    for name, model in second_run.models.items():
        assert_rows(
            model.score(exploration.clean, ["id"]),
            first_run.models[name].score(exploration.clean, ["id"]),
        )


def test_restart_reuses_only_stages_with_unchanged_inputs(spark, config, source):
    run_dir = run_workflow(spark, config, stop_after="glm").folder

    def restart(**overrides) -> list[int]:
        return get_stage_attempts(
            run_workflow(spark, replace(config, **overrides), run_dir, stop_after="glm")
        )

    assert restart(settings=replace(SMALL_MODEL_SETTINGS, elastic_net=0.1)) == [
        1,
        1,
        1,
        1,
        2,
        1,
    ]
    assert restart(settings=replace(SMALL_MODEL_SETTINGS, split_mode="random")) == [
        1,
        1,
        1,
        3,
        3,
        3,
    ]
    assert restart(label_mode="rank") == [1, 1, 4, 4, 4, 4]
    source.write_text(source.read_text() + "\n100,b,1,,2024-01-02,18")
    assert restart() == [5] * 6


def test_restart_reruns_partially_written_stage(spark, config, tmp_path, monkeypatch):
    run_dir = str(tmp_path / "run")
    original_save = LinearModel.save

    def save_then_fail(*args):
        original_save(*args)
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(LinearModel, "save", save_then_fail)
        run_workflow(spark, config, run_dir, stop_after="linear")
    assert get_stage_attempts(
        run_workflow(spark, config, run_dir, stop_after="linear")
    ) == [1, 1, 1, 1, 2]


@pytest.mark.parametrize(
    ("changes", "error", "complaint"),
    [
        ({"on_invalid": "error"}, InvalidRowsError, "'usage.gb'"),
        ({"drop_empty_predictors": False}, InvalidRowsError, "'fax'"),
        ({"target_column": "price"}, SchemaError, "no column 'price'"),
        (
            {"settings": replace(SMALL_MODEL_SETTINGS, train_split=1e-9)},
            EmptySideError,
            "no training rows",
        ),
    ],
)
def test_invalid_input_raises_descriptive_error(
    spark, config, changes, error, complaint
):
    with pytest.raises(error, match=complaint):
        run_workflow(spark, replace(config, **changes))


def test_iterative_solver_does_not_require_collecting_vocabulary(
    spark, config, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_VOCABULARY_BYTES", 0)
    config = replace(config, settings=Settings(solver="iterative"))
    first_run = run_workflow(spark, config, stop_after="linear")
    assert first_run.model_table.filter(
        "id = 4"
    ).first().features.toArray().tolist() == [1, 4]
    assert first_run.leaderboard.first().r2 > 0.95
    assert_rows(
        run_workflow(spark, config, first_run.folder, stop_after="linear").predictions,
        first_run.predictions,
    )


def test_reads_source_with_configured_schema_and_options(spark, tmp_path):
    (tmp_path / "bills.csv").write_text("id;zone;AvgBill\n1;04;2.5\n2;4;3\n")
    config = RunConfig(
        str(tmp_path),
        source_schema="id int, zone string, AvgBill double",
        source_options={"sep": ";"},
    )
    exploration = run_workflow(spark, config, stop_after="profile").exploration
    assert_rows(exploration.categories, [("zone", "04", 1, 2.5), ("zone", "4", 1, 3.0)])


def test_command_line(spark, source, capsys):
    options = "--on-invalid skip --drop-empty-predictors --n-trees 2 --max-iter 2 --max-depth 1 --standardize"
    main([str(source), *options.split()])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("usage.gb", "rows_before", "1 rows left out", "Gradient Boosting")
    )
    with pytest.raises(SystemExit):
        main([str(source), "--train-split", "80"])
    assert "train_split=80.0" in capsys.readouterr().err
