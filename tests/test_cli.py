"""Test the CLI end to end, from CSV ingestion to report output."""

from __future__ import annotations

import pytest
from tillwise.catalog import all_queries
from tillwise.cli import main

# Synthetic test data.
FILES = {
    "customer.csv": "header\n1,IT,Senior Analyst,1980-01-01,Comfort,true,North,7.5,Ana Torv,1 Mill Way\n",
    "product.csv": "header\n5,Arvo,Road,elite,M,2500,1800\n5,Belt,City,entry,M,900,400\n",
    "orders.csv": "header\n10,1,2017-05-01,Approved,true\n11,99,2017-05-01,Approved,true\n",
    "order_items.csv": "header\n10,1,5,120\n11,1,5,7\n10,2,5,many\n",
}

pytestmark = pytest.mark.usefixtures("spark")


def test_run_builds_clean_layer_and_report_from_csv(tmp_path, capsys):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    clean_dir = str(tmp_path / "clean")
    reports_dir = str(tmp_path / "reports")
    assert (
        main(["run", "load_and_clean_csv", str(tmp_path), "--output", clean_dir]) == 0
    )
    assert (
        main(
            [
                "run",
                "high_cost_brands",
                clean_dir,
                "--output",
                reports_dir,
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                reports_dir,
                "SELECT concat(brand, ' sold ', units) FROM high_cost_brands",
            ]
        )
        == 0
    )
    assert "Arvo sold 120" in capsys.readouterr().out
    assert (
        main(
            ["run", "high_cost_brands", clean_dir, "--parameters", '{"min_units": 121}']
        )
        == 0
    )
    assert "Arvo" not in capsys.readouterr().out


def test_list_prints_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [words[0] for words in lines] == list(all_queries())
    assert all(len(words) > 4 for words in lines)


def test_import_preserves_file_names_and_is_idempotent(tmp_path, capsys):
    (tmp_path / "orders_1 (a+b).csv").write_text(FILES["orders.csv"])
    tables_dir = str(tmp_path / "tables")
    for _ in range(2):
        main(["import", str(tmp_path), tables_dir])
    main(["sql", tables_dir, "SELECT file_name FROM raw_orders_files"])
    stdout = capsys.readouterr().out
    assert stdout.startswith("new files imported: 1\nnew files imported: 0\n")
    assert "orders_1 (a+b).csv" in stdout


@pytest.mark.parametrize(
    ("query", "options", "complaint"),
    [
        ("nothing", [], "there is no query nothing"),
        ("null_audit", [], "PATH_NOT_FOUND"),
        ("load_and_clean_csv", [], "there are no CSV files"),
        ("null_audit", ["--parameters", '{"a": 1}'], "takes no parameters"),
        ("exclusive_brands", ["--parameters", '{"colour": 1}'], "but not colour"),
        (
            "run_all_reports",
            ["--parameters", '{"high_cost_brands": {"min_unit": 1}}'],
            "but not min_unit",
        ),
    ],
)
def test_invalid_command_prints_error_and_exits_with_status_2(
    tmp_path, capsys, query, options, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main(["run", query, str(tmp_path), *options])
    assert complaint in capsys.readouterr().err
