import pyarrow.parquet as pq
import pytest

from starmart.cli import main
from starmart.crosscheck import get_crosscheck_sql
from starmart.reports.orders import sales_by_order
from tests.support import assert_tables_equal, list_data_files, expected_table


def test_refresh_then_report(spark, small_dir, tmp_path):
    mart_dir = str(tmp_path / "mart")
    report_dir = str(tmp_path / "report")
    main(["refresh", "--source", small_dir, "--target", mart_dir, "--name", "nightly"])
    main(["report", "--target", mart_dir, "--name", "morning", "--output", report_dir])
    assert_tables_equal(
        pq.read_table(report_dir),
        expected_table(small_dir, get_crosscheck_sql(sales_by_order)),
    )


def test_run_writes_to_target_and_prints_rows(spark, odd_dir, tmp_path, capsys):
    main(["run", "dim_ship_method", "--source", odd_dir, "--target", str(tmp_path)])
    assert "Unused" in capsys.readouterr().out
    assert list_data_files(tmp_path / "stg" / "ship_method")


def test_jobs_command_lists_descriptions(capsys):
    main(["jobs"])
    assert "Count one year's shop orders by month" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("run sales_by_ordre --source in", "no job sales_by_ordre"),
        ("run sales_cube --source in --target out", "stores no tables"),
        ("refresh --source in --target out --years 0", "at least a year"),
        ("report --target nowhere", "no finished mart"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments.split())
