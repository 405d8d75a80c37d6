"""Tests for the temporary codegen method size limit that keeps model comparison code JIT-compilable."""

import pytest
from tabreg.session import METHOD_LIMIT_SETTING, compilable_methods


def test_method_limit_is_unset_after_error(spark):
    with pytest.raises(KeyError), compilable_methods(spark):
        raise KeyError
    assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None


def test_user_configured_method_limit_is_preserved(spark):
    spark.conf.set(METHOD_LIMIT_SETTING, 20_000)
    try:
        with compilable_methods(spark):
            assert spark.conf.get(METHOD_LIMIT_SETTING) == "20000"
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "20000"
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)
