"""Schema-based inference of column roles for regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from tabreg.errors import SchemaError
from tabreg.functions.columns import create_local_dataframe
from tabreg.functions.validity import get_fields, is_missing

EXCLUDED = "excluded"
UNSUPPORTED = "unsupported"
EMPTY = "empty"


@dataclass(frozen=True)
class Roles:
    """The columns of a modelling table grouped by role, each group in schema order.

    ``left_out`` pairs each remaining column with the reason it is not a predictor: ``excluded`` by
    the user, an ``unsupported`` type, or ``empty`` (all values missing).
    """

    id: str
    target: str
    categorical: tuple[str, ...] = ()
    continuous: tuple[str, ...] = ()
    left_out: tuple[tuple[str, str], ...] = ()

    @property
    def predictors(self) -> tuple[str, ...]:
        """The categorical predictors followed by the continuous ones."""
        return self.categorical + self.continuous

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns that a model needs."""
        return (self.id, *self.predictors, self.target)

    def without_empty(self, empty_columns: Sequence[str]) -> Roles:
        """Return a copy with the predictors from ``find_empty_predictors`` moved to ``left_out``."""
        return replace(
            self,
            categorical=tuple(
                name for name in self.categorical if name not in empty_columns
            ),
            continuous=tuple(
                name for name in self.continuous if name not in empty_columns
            ),
            left_out=self.left_out + tuple((name, EMPTY) for name in empty_columns),
        )

    def by_column(self) -> dict[str, str]:
        """Map each column to its role, or to the reason it was left out."""
        return {
            self.id: "id",
            self.target: "target",
            **dict.fromkeys(self.categorical, "categorical"),
            **dict.fromkeys(self.continuous, "continuous"),
            **dict(self.left_out),
        }


def resolve_column_name(schema: StructType, name: str) -> str:
    """Resolve ``name`` against the schema, falling back to a unique case-insensitive match."""
    if name in schema.names:
        return name
    matches = [
        candidate for candidate in schema.names if candidate.lower() == name.lower()
    ]
    if len(matches) != 1:
        raise SchemaError(
            f"the table has no column {name!r}; its columns are {schema.names}"
        )
    return matches[0]


def assign_roles(
    schema: StructType,
    id_column: str,
    target_column: str,
    predictors: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    categorical: Sequence[str] = (),
    check_target: bool = True,
) -> Roles:
    """Assign roles from column names and types, without reading any data.

    Strings and the columns named in ``categorical`` are categorical. Numeric and boolean columns are
    continuous. Other types are left out, or raise ``SchemaError`` if listed in ``predictors``.
    A non-numeric target also raises, unless ``check_target`` is disabled for report-only use.
    """
    id_column = resolve_column_name(schema, id_column)
    target_column = resolve_column_name(schema, target_column)
    target_type = schema[target_column].dataType
    if check_target and not isinstance(target_type, NumericType):
        raise SchemaError(
            f"the target {target_column!r} must be numeric, not {target_type.simpleString()}"
        )
    if id_column == target_column:
        raise SchemaError(f"{id_column!r} cannot be both the id and the target")
    selected = {
        resolve_column_name(schema, name)
        for name in (schema.names if predictors is None else predictors)
    }
    selected -= {resolve_column_name(schema, name) for name in exclude}
    categorical_overrides = {resolve_column_name(schema, name) for name in categorical}

    categorical_columns = []
    continuous_columns = []
    left_out = []
    for field in schema:
        if field.name in (id_column, target_column):
            continue
        if field.name not in selected:
            left_out.append((field.name, EXCLUDED))
        elif field.name in categorical_overrides or isinstance(
            field.dataType, StringType
        ):
            categorical_columns.append(field.name)
        elif isinstance(field.dataType, (NumericType, BooleanType)):
            continuous_columns.append(field.name)
        elif predictors is None:
            left_out.append((field.name, UNSUPPORTED))
        else:
            raise SchemaError(
                f"the predictor {field.name!r} has the unusable type {field.dataType.simpleString()}"
            )
    return Roles(
        id_column,
        target_column,
        tuple(categorical_columns),
        tuple(continuous_columns),
        tuple(left_out),
    )


def find_empty_predictors(df: DataFrame, roles: Roles) -> list[str]:
    """Return the predictors that contain only null or NaN, which would make every row invalid."""
    if not roles.predictors:
        return []
    has_values = df.agg(
        *[F.bool_or(~is_missing(field)) for field in get_fields(df, roles.predictors)]
    ).first()
    return [
        name for name, has_value in zip(roles.predictors, has_values) if not has_value
    ]


def describe_roles(df: DataFrame, roles: Roles) -> DataFrame:
    """Return one row per column with its 1-based ``ordinal``, ``column_name``, ``data_type`` and ``role``."""
    role_by_column = roles.by_column()
    rows = [
        (ordinal, field.name, field.dataType.simpleString(), role_by_column[field.name])
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "ordinal int, column_name string, data_type string, role string",
    )
