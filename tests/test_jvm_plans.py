"""Every job's plan stays on the JVM: no Python UDF or pandas operator anywhere."""

from __future__ import annotations

from tierlake.cli import available_jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_no_job_runs_python_per_row(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    for name, job in available_jobs().items():
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        found = [op for op in PYTHON_OPERATORS if op in plan]
        assert not found, f"{name} plans {found}"
