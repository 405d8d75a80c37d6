"""End-to-end pipeline: load, clean, profile, encode, split, then fit and compare four models.

Each stage persists its table or model to shared storage, so the source is parsed and
deduplicated only once, an executor failure recomputes at most one stage, and an interrupted
run can be resumed.
"""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabreg.config import RunConfig, validate_choice
from tabreg.errors import InvalidRowsError
from tabreg.functions.columns import quoted, create_local_dataframe
from tabreg.models.base import Model
from tabreg.models.comparison import LEARNERS, Learner, Summary, assess, leaderboard
from tabreg.models.holdout import Holdout
from tabreg.operators.cleaning import (
    audit_from_counts,
    clean_from_counts,
    drop_invalid_rows,
    validate_rows,
    count_row_occurrences,
)
from tabreg.operators.levels import rank_labels, with_ranked_target
from tabreg.operators.model_tables import encode_rows
from tabreg.operators.profiling import category_profile, numeric_profile
from tabreg.operators.roles import (
    Roles,
    assign_roles,
    describe_roles,
    find_empty_predictors,
)
from tabreg.operators.splitting import TRAIN, TrainTestSplit, split_rows
from tabreg.plans.exploration import ExplorationReport
from tabreg.plans.stages import JobAttempt, fingerprint_files
from tabreg.session import run_concurrently
from tabreg.sources.files import load_with_expected_schema, load_table
from tabreg.sources.snapshots import Snapshot
from tabreg.sources.storage import make_unique_path

log = logging.getLogger(__name__)

STAGES = (
    "clean",
    "profile",
    "encode",
    "split",
    *(learner.name for learner in LEARNERS),
)

_SPLIT_COLUMN = "tabreg_side"


def run_workflow(
    spark: SparkSession,
    config: RunConfig,
    folder: str | None = None,
    stop_after: str = STAGES[-1],
) -> Workflow:
    """Run ``STAGES`` up to and including ``stop_after`` and return their results.

    If ``folder`` points to a previous run, completed stages are reused when their source files and
    settings are unchanged. Defaults to a new directory in the cluster's shared storage.
    """
    validate_choice("stop_after", stop_after, STAGES)
    workflow = Workflow(spark, config, folder or make_unique_path(spark, "workflow"))
    workflow.run(STAGES[: STAGES.index(stop_after) + 1])
    return workflow


class Workflow:
    """A single workflow attempt. Properties expose the results of completed stages."""

    def __init__(self, spark: SparkSession, config: RunConfig, folder: str) -> None:
        self.spark = spark
        self.config = config
        self.folder = folder
        self._finished: dict[str, Snapshot] = {}
        self._fitted: dict[str, Model] = {}

    @cached_property
    def exploration(self) -> ExplorationReport:
        """The source column types, cleaned rows, cleaning audit, and numeric and categorical profiles."""
        profile = self._finished["profile"]
        roles = self._roles_of(self._clean_rows)
        return ExplorationReport(
            roles=roles,
            columns=describe_roles(self._clean_rows, roles),
            clean=self._clean_rows,
            audit=audit_from_counts(self._finished["clean"].read("tally")),
            numeric=profile.read("numeric"),
            categories=profile.read("categories"),
        )

    @property
    def roles(self) -> Roles:
        """The column roles used for training, excluding empty predictors if ``drop_empty_predictors`` is set."""
        return self._roles_of(self._clean_rows).without_empty(
            self._finished["encode"].facts["empty"]
        )

    @property
    def n_left_out(self) -> int:
        """The number of cleaned rows dropped for containing a null, NaN or infinite value."""
        return (
            self._finished["clean"].facts["n_rows"]
            - self._finished["encode"].facts["n_rows"]
        )

    @property
    def label_ranks(self) -> DataFrame | None:
        """The mapping from target ``value`` to ``label`` in ``rank`` mode, otherwise ``None``."""
        return (
            self._finished["encode"].read("ranks")
            if self.config.label_mode == "rank"
            else None
        )

    @property
    def model_table(self) -> DataFrame:
        """``id``, ``label`` and ``features`` of every modelling row."""
        return encode_rows(self.samples.rows, self.roles)

    @property
    def samples(self) -> TrainTestSplit:
        """The train/test split shared by all four models."""
        return TrainTestSplit(
            self._finished["split"].read("rows"), F.col(_SPLIT_COLUMN)
        )

    @cached_property
    def models(self) -> dict[str, Model]:
        """The fitted models, keyed by stage name. Models from previous attempts are loaded from storage."""
        stages = self._model_stages.items()
        return {
            name: self._fitted.get(name) or Model.load(self.spark, stage.path)
            for name, stage in stages
        }

    @property
    def leaderboard(self) -> DataFrame:
        """Test metrics and run time for each model."""
        return leaderboard(
            self.spark,
            [
                Summary(**stage.facts["summary"])
                for stage in self._model_stages.values()
            ],
        )

    @property
    def predictions(self) -> DataFrame:
        """All modelling rows with their split (``side``) and each ``<stage>_prediction`` (null for training rows)."""
        train_df, test_df = (
            df.withColumnRenamed(_SPLIT_COLUMN, "side")
            for df in (self.samples.train, self.samples.test)
        )
        for name, model in self.models.items():
            scored_df = model.score(test_df, [F.struct("*").alias("row")])
            test_df = scored_df.select(
                "row.*", F.col("prediction").alias(f"{name}_prediction")
            )
        return test_df.unionByName(train_df, allowMissingColumns=True)

    @property
    def progress(self) -> DataFrame:
        """One row per completed stage, with the ``attempt`` that computed it, ``n_rows`` and, for models, ``rmse``."""
        rows = [
            (
                ordinal,
                name,
                stage.facts["attempt"],
                stage.facts["n_rows"],
                stage.facts.get("summary", {}).get("rmse"),
            )
            for ordinal, (name, stage) in enumerate(self._finished.items(), start=1)
        ]
        return create_local_dataframe(
            self.spark,
            rows,
            "ordinal int, stage string, attempt int, n_rows bigint, rmse double",
        )

    def run(self, stages: tuple[str, ...]) -> None:
        """Compute or reuse ``stages``, which must be a prefix of ``STAGES``. Models are fitted concurrently."""
        config = self.config
        settings = self.config.settings
        attempt = JobAttempt(self.spark, self.folder)
        reader_config = [
            config.source_format,
            config.source_schema,
            config.check_schema,
            dict(config.source_options),
        ]
        source_inputs = [
            config.source_path,
            fingerprint_files(self.spark, config.source_path),
            *reader_config,
        ]
        column_config = [
            config.id_column,
            config.target_column,
            config.predictors,
            config.exclude,
            config.categorical,
        ]
        preprocessing_stages = [
            ("clean", None, source_inputs, self._clean),
            ("profile", "clean", column_config, self._profile),
            (
                "encode",
                "clean",
                [*column_config, config.label_mode, config.on_invalid],
                self._encode,
            ),
            (
                "split",
                "encode",
                [settings.split_mode, settings.train_split, settings.random_state],
                self._split,
            ),
        ]
        for name, upstream, inputs, compute in preprocessing_stages[: len(stages)]:
            self._finished[name] = attempt.stage(
                name, [upstream and self._finished[upstream].path, inputs], compute
            )
        if learners := [learner for learner in LEARNERS if learner.name in stages]:
            self._run_models(attempt, learners)

    def _run_models(self, attempt: JobAttempt, learners: list[Learner]) -> None:
        split_path = self._finished["split"].path
        settings = asdict(self.config.settings)
        inputs = {
            learner.name: [split_path, *map(settings.get, learner.settings)]
            for learner in learners
        }
        holdout = Holdout(self.samples, self.roles)

        def run_model_stage(learner: Learner) -> Snapshot:
            return attempt.stage(
                learner.name, inputs[learner.name], partial(self._fit, learner, holdout)
            )

        self._finished.update(
            zip(inputs, run_concurrently(self.spark, run_model_stage, learners))
        )

    @property
    def _model_stages(self) -> dict[str, Snapshot]:
        return {
            name: stage
            for name, stage in self._finished.items()
            if "summary" in stage.facts
        }

    @cached_property
    def _clean_rows(self) -> DataFrame:
        return clean_from_counts(self._finished["clean"].read("tally"))

    def _roles_of(self, df: DataFrame) -> Roles:
        config = self.config
        return assign_roles(
            df.schema,
            config.id_column,
            config.target_column,
            config.predictors,
            config.exclude,
            config.categorical,
        )

    def _valid_rows(self, roles: Roles) -> DataFrame:
        return drop_invalid_rows(
            self._clean_rows.selectExpr(*map(quoted, roles.columns))
        )

    def _load(self) -> DataFrame:
        config = self.config
        path = config.source_path
        source_format = config.source_format
        options = config.source_options
        if config.source_schema and config.check_schema:
            return load_with_expected_schema(
                self.spark,
                path,
                StructType.fromDDL(config.source_schema),
                source_format,
                **options,
            )
        return load_table(
            self.spark, path, source_format, config.source_schema, **options
        )

    def _clean(self, stage: Snapshot) -> None:
        source_df = self._load()
        log.info(
            "the source has the schema %s and the roles %s",
            source_df.schema.simpleString(),
            self._roles_of(source_df),
        )
        audit = audit_from_counts(
            stage.write("tally", count_row_occurrences(source_df))
        ).first()
        log.info("cleaning counted %s", audit.asDict())
        stage.facts["n_rows"] = audit.rows_after

    def _profile(self, stage: Snapshot) -> None:
        roles = self._roles_of(self._clean_rows)
        stage.write("numeric", numeric_profile(self._clean_rows, roles.continuous))
        stage.write(
            "categories",
            category_profile(self._clean_rows, roles.categorical, roles.target),
        )
        stage.facts["n_rows"] = self._finished["clean"].facts["n_rows"]

    def _encode(self, stage: Snapshot) -> None:
        roles = self._roles_of(self._clean_rows)
        empty_predictors = []
        n_rows = self._valid_rows(roles).count()
        if not n_rows:
            empty_predictors = find_empty_predictors(self._clean_rows, roles)
            if empty_predictors and not self.config.drop_empty_predictors:
                raise InvalidRowsError(
                    f"the predictors {empty_predictors} are empty; exclude them or set drop_empty_predictors"
                )
            roles = roles.without_empty(empty_predictors)
            n_rows = self._valid_rows(roles).count()
        n_dropped = self._finished["clean"].facts["n_rows"] - n_rows
        if n_dropped and self.config.on_invalid == "error":
            validate_rows(self._clean_rows, roles.columns)
        log.info(
            "%d rows are left out for missing values, and the columns %s",
            n_dropped,
            dict(roles.left_out),
        )
        valid_df = self._valid_rows(roles)
        if self.config.label_mode == "rank":
            stage.write("ranks", rank_labels(valid_df, roles.target))
        stage.facts.update(n_rows=n_rows, empty=empty_predictors)

    def _split(self, stage: Snapshot) -> None:
        roles = self.roles
        df = self._valid_rows(roles)
        df = df.withColumn(
            _SPLIT_COLUMN, split_rows(df, roles.id, self.config.settings).side
        )
        if self.config.label_mode == "rank":
            df = with_ranked_target(df, roles.target, self.label_ranks)
        stage.facts["n_rows"] = (
            stage.write("rows", df, partition_by=[_SPLIT_COLUMN])
            .filter(F.col(_SPLIT_COLUMN) == TRAIN)
            .count()
        )

    def _fit(self, learner: Learner, holdout: Holdout, stage: Snapshot) -> None:
        assessment = assess(learner, holdout, self.config.settings)
        assessment.model.save(self.spark, stage.path)
        self._fitted[learner.name] = assessment.model
        stage.facts.update(
            n_rows=assessment.summary.n_test, summary=assessment.summary._asdict()
        )
