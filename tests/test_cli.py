"""Test the command-line interface. All insurers are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterbook.cli import JOBS, build_parser, main
from tests.helpers import add_rows


@pytest.fixture
def data_dir(spark, tmp_path):
    insurers = [
        (str(key), None, f"SEGURO {key}", "Cooperativa", "SP") for key in range(5)
    ]
    return add_rows(tmp_path, "insurers", insurers)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help_text(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.__name__, "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job.__name__ for job in JOBS if f"`{job.__name__}`" not in readme] == []


def test_dates_default_to_today_and_options_are_typed():
    parse = build_parser().parse_args
    assert parse(["keep_recent_quarters", "data"]).as_of == date.today()
    args = parse(
        ["keep_recent_quarters", "data", "--as-of", "2024-02-29", "--include-current"]
    )
    assert (args.as_of, args.quarters, args.include_current) == (
        date(2024, 2, 29),
        3,
        True,
    )


def test_result_is_printed_or_saved(data_dir, tmp_path, capsys):
    main(["search_insurers", data_dir, "--term", "o 3"])
    stdout = capsys.readouterr().out
    assert "SEGURO 3" in stdout and "SEGURO 2" not in stdout
    output_path = str(tmp_path / "page")
    main(
        [
            "page_insurer_directory",
            data_dir,
            "--page",
            "3",
            "--page-size",
            "2",
            "--save",
            output_path,
        ]
    )
    assert pq.read_table(output_path)["registry_id"].to_pylist() == ["4"]


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        ("quarter_flows", [], "There is nothing at"),
        ("page_insurer_directory", ["--page", "0"], "must be at least 1"),
    ],
)
def test_invalid_input_exits_with_error_message(data_dir, job, options, message):
    with pytest.raises(SystemExit, match=message):
        main([job, data_dir, *options])
