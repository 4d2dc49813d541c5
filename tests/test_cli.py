"""Tests for the command-line interface."""

import inspect

from holdfast import cli
from holdfast.learning.learners import NeuralNet
from holdfast.sources.store import Output


def test_jobs_have_docstrings_and_accept_spark_and_data_dir():
    for name, job in cli.discover_jobs().items():
        assert (
            list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
            and job.__doc__
        ), name
    assert "retention_campaign" in cli.build_parser().format_help()


def test_options_are_parsed_by_type():
    def parse(command: str) -> dict:
        return vars(
            cli.build_parser().parse_args([*command.split(), "--data-dir", "tables"])
        )

    options = parse(
        "quick_benchmark --models dummy neural_net --test-share 0.3 --guided"
    )
    assert (options["models"], options["test_share"], options["guided"]) == (
        ["dummy", "neural_net"],
        0.3,
        True,
    )
    assert "trials" not in options
    assert parse('neural_net_training --learner {"hidden_layers":[128,64]}')[
        "learner"
    ] == NeuralNet(hidden_layers=(128, 64))


def test_job_writes_result_table(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    cli.main(
        [
            "top_at_risk_customers",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--count",
            "3",
        ]
    )
    assert Output(spark, str(tmp_path)).table("result").read().count() == 3
