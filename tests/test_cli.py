from datetime import date, datetime, timedelta

import pytest

from bunkflow.cli import build_parser, main
from bunkflow.jobs import JOBS
from bunkflow.sources.store import Store
from tests.building import day
from tests.comparing import to_tuples


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for job in JOBS:
        assert job.__name__ in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert "--source" in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    parse = build_parser().parse_args
    dataset_args = parse(
        "gen_dataset --source s --target t --counts hostel=2,rooms=9 --seed 3".split()
    )
    assert (dataset_args.counts, dataset_args.seed) == ({"hostel": 2, "rooms": 9}, 3)
    assert abs(dataset_args.now - datetime.now()) < timedelta(minutes=1)
    assert parse("client_stays --source s --ids 4,5".split()).ids == [4, 5]
    date_args = parse(
        "free_seats_for_dates --source s --arrival 2026-01-02 --departure 2026-01-05".split()
    )
    assert (date_args.arrival, date_args.departure) == (
        date(2026, 1, 2),
        date(2026, 1, 5),
    )


def test_job_that_writes_tables_requires_target():
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args("build_warehouse --source s".split())


def test_result_is_printed_or_written_to_output(
    spark, make_source, target, capsys, caplog
):
    caplog.set_level("INFO", "bunkflow")
    source = make_source(
        accommodation=[(41, 1, 1, day(-9), day(-5)), (42, 1, 1, day(-9), day(-1))]
    )
    command = ["current_residence", "--source", source, "--now", "2025-06-12T08:00:00"]
    main(command)
    assert "42" in capsys.readouterr().out
    main([*command, "--output", target])
    assert to_tuples(Store(spark, target).table("current_residence").read()) == [
        (42, 1, 1, day(-9), day(-1))
    ]
    assert f"wrote {target}/current_residence/" in caplog.text


def test_unknown_table_exits_with_one_line_error(spark, empty, caplog):
    caplog.set_level("INFO", "bunkflow")
    with pytest.raises(SystemExit, match="^bunkflow: unknown table 'guests'"):
        main(["list_table", "--source", empty, "--table", "guests"])
