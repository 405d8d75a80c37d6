"""Tests that schemas and configuration are validated before processing starts."""

from math import inf, nan

import pytest
from pyspark.sql.types import StructType

from tabreg import Roles, RunConfig, SchemaError, Settings, assign_roles
from tabreg.functions.columns import create_local_dataframe
from tabreg.operators.roles import find_empty_predictors


@pytest.fixture
def schema(spark) -> StructType:
    return StructType.fromDDL(
        "ID string, plan string, zone int, paid boolean, day date, note string, Bill decimal(9,2)"
    )


def test_roles_are_assigned_from_column_types_and_user_overrides(schema):
    roles = assign_roles(schema, "id", "bill", exclude=["note"], categorical=["zone"])
    assert roles == Roles(
        "ID",
        "Bill",
        ("plan", "zone"),
        ("paid",),
        (("day", "unsupported"), ("note", "excluded")),
    )
    assert assign_roles(
        schema, "id", "bill", predictors=["paid", "bill"]
    ).predictors == ("paid",)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (("key", "bill"), "no column 'key'"),
        (("id", "price"), "no column 'price'"),
        (("id", "plan"), "'plan' must be numeric"),
        (("bill", "bill"), "both the id and the target"),
        (("id", "bill", ["tenure"]), "no column 'tenure'"),
        (("id", "bill", ["day"]), "'day' has the unusable type date"),
    ],
)
def test_invalid_role_assignment_raises_descriptive_schema_error(
    schema, arguments, complaint
):
    with pytest.raises(SchemaError, match=complaint):
        assign_roles(schema, *arguments)


def test_empty_predictors_are_excluded_with_reason(spark):
    rows = [(1, None, "", nan, 1.0), (2, None, None, None, 2.0)]
    df = create_local_dataframe(
        spark, rows, "id int, nothing string, blank string, fax double, bill double"
    )
    roles = assign_roles(df.schema, "id", "bill")
    roles = roles.without_empty(find_empty_predictors(df, roles))
    assert (roles.predictors, dict(roles.left_out)) == (
        ("blank",),
        {"nothing": "empty", "fax": "empty"},
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"train_split": 1.0},
        {"train_split": nan},
        {"max_iter": 0},
        {"max_depth": 31},
        {"max_bins": 1},
        {"n_trees": 0},
        {"elastic_net": 1.1},
        {"reg_param": inf},
        {"fit_intercept": None},
        {"split_mode": "stratified"},
    ],
)
def test_invalid_setting_raises_error_with_setting_name(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        Settings(**fault)


def test_unknown_label_mode_is_rejected():
    with pytest.raises(ValueError, match="label_mode must be one of value, rank"):
        RunConfig("bills.csv", label_mode="index")


def test_non_numeric_target_is_allowed_when_target_check_is_disabled(schema):
    assert (
        assign_roles(schema, "id", "note", check_target=False).by_column()["note"]
        == "target"
    )
