"""Cleaning, profiling and regression modelling of large tables on Spark."""

from tabreg.config import RunConfig, Settings
from tabreg.errors import (
    EmptySideError,
    InvalidRowsError,
    NotConvergedError,
    SchemaError,
    TooManyLevelsError,
)
from tabreg.models.base import Model
from tabreg.models.holdout import Holdout, fit_glm, fit_linear
from tabreg.models.many_levels import fit_many_levels
from tabreg.operators.model_tables import encode_rows, spread_features
from tabreg.operators.roles import Roles, assign_roles
from tabreg.operators.splitting import split_rows
from tabreg.plans.exploration import explore
from tabreg.plans.workflow import run_workflow
from tabreg.sources.files import export_table, load_table
from tabreg.sources.snapshots import SnapshotStore

__all__ = [
    "EmptySideError",
    "Holdout",
    "InvalidRowsError",
    "Model",
    "NotConvergedError",
    "Roles",
    "RunConfig",
    "SchemaError",
    "Settings",
    "SnapshotStore",
    "TooManyLevelsError",
    "assign_roles",
    "encode_rows",
    "explore",
    "export_table",
    "fit_glm",
    "fit_linear",
    "fit_many_levels",
    "load_table",
    "run_workflow",
    "split_rows",
    "spread_features",
]
