"""Every standard run completes over the tables with NULLs, repeated rows and repeated keys."""

import inspect

import pytest

from orderlake import runs

RUNS = sorted(
    name
    for name, fn in inspect.getmembers(runs, inspect.isfunction)
    if fn.__module__ == runs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "root"]
)


@pytest.mark.parametrize("name", RUNS)
def test_run_completes_on_odd_rows(spark, data_dir, name):
    df = getattr(runs, name)(spark, f"{data_dir}/odd")
    assert df.count() >= 0
