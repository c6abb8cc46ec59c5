"""Test CSV import and export against a character-by-character reference parser. Malformed lines are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    read_tables,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)
from tillwise import Shop, TableStore
from tillwise.plans import csv_export, csv_import, csv_load, queries
from tillwise.quality import queries as audits
from tillwise.reports.orders import daily_online_orders
from tillwise.schemas import (
    CSV_LINES,
    DATE,
    FLAG,
    INT,
    MONEY,
    ORDER_ITEMS,
    PRODUCTS,
    RELATIONSHIPS,
    TABLES,
    TEXT,
)
from tillwise.session import session_settings
from tillwise.sources.csv_files import read_csv, write_csv
from tillwise.sources.csv_lines import (
    open_lines,
    parse_lines,
    read_lines,
    split_fields,
    unquote,
)


def reference_split_line(line: str) -> list[str | None] | None:
    fields, state = [None], "start"
    for character in line.removesuffix("\r"):
        if character == "," and state != "quoted":
            fields, state = [*fields, None], "start"
        elif character == '"' and state == "start":
            fields[-1], state = "", "quoted"
        elif character == '"' and state == "quoted":
            state = "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1], state = (fields[-1] or "") + character, (
                "bare" if state in ("start", "bare") else "quoted"
            )
    return None if state == "quoted" else fields


def reference_cast(text: str, data_type):
    def require(condition: bool) -> None:
        if not condition:
            raise ValueError(text)

    if data_type == TEXT:
        return text
    if data_type == FLAG:
        require(text in ("true", "false"))
        return text == "true"
    if data_type == DATE:
        require(date.fromisoformat(text).isoformat() == text)
        return date.fromisoformat(text)
    integer_part, separator, fraction = text.removeprefix("-").partition(".")
    require(text.isascii() and integer_part.isdigit())
    if data_type == MONEY:
        require(
            int(integer_part) < 10**10
            and (not separator or fraction.isdigit() and len(fraction) <= 2)
        )
        return Decimal(text)
    limit = 2**31 if data_type == INT else 2**63
    require(-limit <= int(text) < limit)
    return int(text)


def reference_import(lines: list[tuple], table) -> tuple[list[tuple], list[tuple]]:
    """Return the expected accepted rows, prefixed with their line ID, and the rejected records."""
    accepted, rejected = [], []
    for line_id, file_name, kind, line_no, content in lines:
        if kind != table.csv_kind or line_no == 1 or content in ("", "\r"):
            continue
        fields, values = reference_split_line(content), []
        if fields is None or len(fields) != len(table.csv_schema):
            rejected.append(
                (
                    line_id,
                    file_name,
                    line_no,
                    "quoting" if fields is None else "field_count",
                    None,
                )
            )
            continue
        try:
            for text, column in zip(fields, table.csv_schema):
                values.append(
                    None if text is None else reference_cast(text, column.dataType)
                )
            accepted.append((line_id, *values))
        except ValueError:
            rejected.append(
                (
                    line_id,
                    file_name,
                    line_no,
                    "type",
                    table.csv_schema.names[len(values)],
                )
            )
    return accepted, rejected


def reference_line_outcomes(lines: list[tuple]) -> dict[str, dict[int, str]]:
    """Return each line's expected outcome in a full load, keyed by CSV kind and then line ID."""

    def product_sort_key(row: dict) -> list:
        price = row["list_price"]
        values = [
            None if price is None else -price,
            *(row[name] for name in PRODUCTS.attributes),
            row["line_id"],
        ]
        return [(value is None, value) for value in values]

    outcomes, published_keys = {}, defaultdict(set)
    for table in TABLES:
        accepted, rejected = reference_import(lines, table)
        line_outcomes = outcomes[table.csv_kind] = {
            reject[0]: "malformed" for reject in rejected
        }
        rows = [
            dict(zip(["line_id", *table.csv_schema.names], row)) for row in accepted
        ]
        seen = set()
        for row in sorted(
            rows,
            key=product_sort_key if table is PRODUCTS else lambda row: row["line_id"],
        ):
            key = tuple(row[name] for name in table.key)
            foreign_keys = [fk for fk in RELATIONSHIPS if fk.child is table]
            is_orphan = any(
                (row[fk.column],) not in published_keys[fk.parent]
                for fk in foreign_keys
            )
            outcome = (
                "null_key"
                if None in key
                else (
                    "duplicate"
                    if key in seen
                    else "orphan" if is_orphan else "published"
                )
            )
            line_outcomes[row["line_id"]] = outcome
            seen.add(key)
            if outcome == "published":
                published_keys[table].add(key)
    return outcomes


def write_files(folder: Path, lines: list[tuple]) -> str:
    folder.mkdir(exist_ok=True)
    for file_name in {line[1] for line in lines}:
        (folder / file_name).write_bytes(
            "".join(f"{line[4]}\n" for line in lines if line[1] == file_name).encode()
        )
    return str(folder)


@pytest.fixture(scope="module")
def odd_lines(odd_dir) -> list[tuple]:
    return read_tables(odd_dir)["csv_lines"]


def test_split_fields_matches_reference_on_short_and_long_lines(spark):
    lines = [
        "".join(line) for length in range(7) for line in product('a,"\r', repeat=length)
    ]
    lines += ['"' + 'x""' * 50_000 + suffix for suffix in ('",1', ",1")] + [
        '"a",' * 5000
    ]
    fields_df = make_df(spark, zip(lines), "line string").select(
        "line", F.transform(split_fields(F.col("line")), unquote)
    )
    assert dict(fields_df.collect()) == {
        line: reference_split_line(line) for line in lines
    }


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_parse_lines_enforces_column_types(spark, table):
    raw_values = [
        *("0", "-0", "007", "0" * 50 + "1", "+1", "1 ", "-"),
        *("1.", ".5", "12.5", "-0.05", "1.005", "1e2", "١", '"7"', '""'),
        *(
            str(sign * 2**bits + offset)
            for sign in (1, -1)
            for bits in (31, 63)
            for offset in (-1, 0)
        ),
        *("9999999999.99", "10000000000", "true", "True", "t", "1\r\r"),
        *(
            "2016-02-29",
            "2017-02-29",
            "2017-1-01",
            "2017-01-01 ",
            "2017-01-01T00",
            "0000-01-01",
            "1582-10-10",
        ),
    ]
    n_cols = len(table.csv_schema)
    contents = [
        "," * index + value + "," * (n_cols - index - 1)
        for value in raw_values
        for index in range(n_cols)
    ]
    lines = [
        (line_no, "file", table.csv_kind, line_no, content)
        for line_no, content in enumerate(contents, 2)
    ]
    accepted, rejected = reference_import(lines, table)

    parsed_df = parse_lines(make_df(spark, lines, CSV_LINES), table)
    assert_same_rows(
        parsed_df.filter("reason IS NULL").select("line_id", *table.csv_schema.names),
        accepted,
    )
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    assert_same_rows(
        rejected_df.select("line_id", "file_name", "line_no", "reason", "column_name"),
        rejected,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_every_line_is_either_imported_or_rejected(request, spark, tables):
    folder = request.getfixturevalue(tables)
    lines, all_rejected = read_tables(folder)["csv_lines"], []
    for table in TABLES:
        accepted, rejected = reference_import(lines, table)
        assert_same_rows(
            getattr(queries, f"import_{table.csv_kind}_csv")(spark, folder), accepted
        )
        all_rejected += rejected
    assert {reject[3] for reject in all_rejected} == {"quoting", "field_count", "type"}
    assert_same_rows(queries.csv_rejects(spark, folder), all_rejected)


def test_import_is_idempotent_across_overlapping_batches(
    spark_at_scale, odd_dir, odd_lines, tmp_path
):
    store = TableStore(spark_at_scale, tmp_path)
    lines_df = open_lines(spark_at_scale, odd_dir)
    for pattern in ("_2", "_[02]", "_1"):
        imported_df = csv_import.import_delivery(
            store, lines_df.filter(F.col("file_name").rlike(pattern)), ORDER_ITEMS
        )
    accepted, rejected = reference_import(odd_lines, ORDER_ITEMS)
    assert_same_rows(imported_df, accepted)
    assert store.read("raw_order_items_rejects").count() == len(rejected)
    assert store.read("raw_order_items_files").count() == 3


def test_delivery_receipts_flag_swapped_header_columns(spark):
    files = {
        "a.csv": ["order_id,item_no,product_id,quantity\r", "1,1,1,1", "", "x"],
        "b.csv": ["item_no,order_id,product_id,quantity", "1,2,3,4"],
    }
    lines = [
        (0, name, "order_items", line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
    ]
    receipts_df = csv_import.delivery_receipts(make_df(spark, lines, CSV_LINES))
    assert_same_rows(
        receipts_df,
        [("a.csv", "order_items", True, 1, 1), ("b.csv", "order_items", False, 1, 0)],
    )


def test_read_lines_preserves_line_numbers_across_input_splits(
    spark, odd_lines, tmp_path
):
    lines = sorted(
        (line for line in odd_lines if line[2] != "notes"),
        key=lambda line: (line[1], line[3]),
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = read_lines(spark, [write_files(tmp_path, lines)])
    assert_same_rows(
        lines_df, [(line_id, *line[1:]) for line_id, line in enumerate(lines, 1)]
    )


@pytest.mark.parametrize(
    ("session", "tables"), [("spark_at_scale", "odd_dir"), ("spark", "medium_dir")]
)
def test_full_load_reconciles_with_source_lines(request, session, tables, tmp_path):
    spark = request.getfixturevalue(session)
    folder = request.getfixturevalue(tables)
    lines = read_tables(folder)["csv_lines"]
    outcomes = reference_line_outcomes(lines)
    contents = {line[0]: line[4] for line in lines}

    summary_df = queries.load_and_clean_csv(spark, folder, str(tmp_path))
    counts = {kind: Counter(by_line.values()) for kind, by_line in outcomes.items()}
    assert_same_rows(
        summary_df,
        [
            (kind, n.total(), *(n[outcome] for outcome in csv_load.LOAD_OUTCOMES))
            for kind, n in counts.items()
        ],
    )
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        store.read("quarantine").select("line_id", "fate", "content"),
        [
            (line_id, outcome, contents[line_id])
            for by_line in outcomes.values()
            for line_id, outcome in by_line.items()
            if outcome != "published"
        ],
    )
    assert_same_rows(
        store.read("ignored_files"),
        {line[1:3] for line in lines if line[2] not in outcomes},
    )
    assert store.read("raw_product").count() > store.read("products").count()
    assert Shop.open(spark, str(tmp_path)).cleaned
    assert collect_rows(daily_online_orders(Shop.open(spark, str(tmp_path))))


def reference_layers(lines: list[tuple]) -> dict[str, dict]:
    """Return each table's expected rows in the raw (imported) and clean (published) layers."""
    outcomes = reference_line_outcomes(lines)
    imported = {table: reference_import(lines, table)[0] for table in TABLES}
    published = {
        table: [
            row
            for row in imported[table]
            if outcomes[table.csv_kind][row[0]] == "published"
        ]
        for table in TABLES
    }
    return {
        layer: {
            table: [dict(zip(table.csv_schema.names, row[1:])) for row in rows]
            for table, rows in tables.items()
        }
        for layer, tables in {"raw": imported, "clean": published}.items()
    }


def test_load_audits_cover_raw_and_clean_layers(spark, odd_dir, odd_lines, store):
    expected, layers = [], reference_layers(odd_lines)
    for (layer, tables), table in product(layers.items(), TABLES):
        rows = tables[table]
        keys = [
            key
            for key in (tuple(row[name] for name in table.key) for row in rows)
            if None not in key
        ]
        failures = {
            ("not_null", name): [row[name] is None for row in rows]
            for name in table.csv_schema.names
        }
        failures["unique", ",".join(table.key)] = [keys.count(key) > 1 for key in keys]
        for fk in (fk for fk in RELATIONSHIPS if fk.child is table):
            parent_key_counts = Counter(row[fk.column] for row in tables[fk.parent])
            match_counts = [
                parent_key_counts[row[fk.column]]
                for row in rows
                if row[fk.column] is not None
            ]
            failures["has_parent", fk.column] = [n == 0 for n in match_counts]
            failures["unambiguous_parent", fk.column] = [n > 1 for n in match_counts]
        expected += [
            (layer, table.csv_kind, *check, len(failed), sum(failed))
            for check, failed in failures.items()
        ]
    assert_same_rows(queries.audit_csv_import(spark, odd_dir, store.folder), expected)

    product_id_counts = Counter(row["product_id"] for row in layers["raw"][PRODUCTS])
    duplicates_df = audits.duplicate_product_ids(spark, store.folder).select(
        "product_id"
    )
    assert_same_rows(
        duplicates_df,
        [(product_id,) for product_id, n in product_id_counts.items() if n > 1],
    )
    row_counts = dict(
        collect_rows(
            audits.key_uniqueness_audit(spark, store.folder).select(
                "table_name", "n_rows"
            )
        )
    )
    assert row_counts == {
        table.raw_name: len(rows) for table, rows in layers["raw"].items()
    }
    brand_stats = (
        TableStore(spark, store.folder)
        .read("null_report")
        .filter("column_name = 'brand'")
        .first()
    )
    assert (
        brand_stats.n_nulls
        == sum(row["brand"] is None for row in layers["clean"][PRODUCTS])
        > 0
    )


def test_csv_to_reports_uses_only_published_rows_and_applies_parameters(
    spark, odd_dir, odd_lines, tmp_path
):
    output_dir = tmp_path / "output"
    with pytest.raises(ValueError, match="but not min_unit"):
        queries.csv_to_reports(
            spark, odd_dir, str(output_dir), {"high_cost_brands": {"min_unit": 1}}
        )
    assert not output_dir.exists()

    published = reference_layers(odd_lines)["clean"]
    tables = {
        table.raw_name: map(dict.values, rows) for table, rows in published.items()
    }
    folder = write_tables(tmp_path / "clean", **tables)
    expected_sql = """SELECT 'high_cost_brands', brand, sum(quantity) AS units FROM clean_lines
        WHERE standard_cost > 1000 GROUP BY brand HAVING units >= 9
        UNION ALL SELECT 'daily_online_orders', order_date::VARCHAR, count(*) FROM clean_orders
        WHERE status = 'Approved' AND is_online GROUP BY order_date"""
    reports_df = queries.csv_to_reports(
        spark, odd_dir, str(output_dir), {"high_cost_brands": {"min_units": 9}}
    )
    actual_df = reports_df.filter(
        "report IN ('high_cost_brands', 'daily_online_orders')"
    )
    assert_same_rows(actual_df, fetch_sql_rows(folder, expected_sql))
    assert {"role_ages_at_date", "top_road_buyers_exactly_two"} <= set(
        TableStore(spark, output_dir).tables
    )


def test_files_with_unrecognised_names_are_reported_and_skipped(spark, store, tmp_path):
    ignored_files = ["orders.csv.bak", "orders_north.csv", "notes.txt"]
    for order_id, name in enumerate(["orders_1[a].csv", *ignored_files]):
        (tmp_path / name).write_text(f"header\n{order_id},,,,\n")
    receipts_df = queries.csv_delivery_receipts(spark, str(tmp_path)).select(
        "file_name", "kind", "n_accepted"
    )
    assert_same_rows(
        receipts_df,
        [
            ("orders_1[a].csv", "orders", 1),
            *((name, "unrecognised", 0) for name in ignored_files),
        ],
    )

    assert csv_import.import_folder(store, str(tmp_path)) == 1
    assert collect_rows(store.read("raw_orders").select("order_id")) == [(0,)]
    assert_same_rows(
        store.read("ignored_files").select("file_name"), zip(ignored_files)
    )


def test_incremental_import_then_clean_matches_reference(store, odd_lines, tmp_path):
    landing_dir = tmp_path / "inbox"
    first_batch = [line for line in odd_lines if line[1].endswith("_0.csv")]
    new_file_counts = [
        csv_import.import_folder(store, write_files(landing_dir, lines))
        for lines in (first_batch, odd_lines, odd_lines)
    ]
    assert new_file_counts == [4, 8, 0]
    csv_load.clean_imports(store)
    for table, line_outcomes in zip(
        TABLES, reference_line_outcomes(odd_lines).values()
    ):
        expected = [
            row[1:]
            for row in reference_import(odd_lines, table)[0]
            if line_outcomes[row[0]] == "published"
        ]
        assert_same_rows(store.read(table.name).drop("line_id"), expected)


def test_csv_round_trip_preserves_all_tables(spark_at_scale, odd_dir, tmp_path):
    shop = Shop.open(spark_at_scale, odd_dir)
    store = TableStore(spark_at_scale, tmp_path)
    csv_export.export_and_reload(store, shop)
    for table in TABLES:
        assert_same_rows(store.read(table.raw_name), shop.stored(table))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        *(
            "".join(text)
            for length in range(4)
            for text in product('a ,"\r\n\\#\t\0\ufeff', repeat=length)
        ),
    ]
    df = make_df(
        spark,
        [(text, row_id, text) for row_id, text in enumerate(texts)],
        "a string, id int, b string",
    )
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), df)


def test_each_exported_file_has_a_quoted_header_and_crlf(spark, tmp_path):
    df = spark.range(2, numPartitions=2).withColumns(
        {"empty": F.lit(""), "missing": F.lit(None).cast(TEXT)}
    )
    write_csv(df, str(tmp_path / "csv"))
    file_contents = [
        path.read_bytes() for path in sorted(tmp_path.glob("csv/part-*.csv"))
    ]
    assert file_contents == [
        b'"id","empty","missing"\r\n%d,"",\r\n' % row_id for row_id in range(2)
    ]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_csv_distinguishes_empty_string_from_null(
    spark, tmp_path, ending, multi_line
):
    lines = [
        ",".join(f'"{name}"' for name in PRODUCTS.schema.names),
        '0,"",,"a,b",M,12.5,',
        "",
    ]
    (tmp_path / "product.csv").write_bytes(ending.join(lines).encode())
    products_df = read_csv(spark, str(tmp_path), PRODUCTS.schema, multi_line=multi_line)
    assert collect_rows(products_df) == [
        (0, "", None, "a,b", "M", Decimal("12.50"), None)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "order_id,item_no,product_id,quantity\r\n1,2,3\r\n",
        "item_no,order_id,product_id,quantity\r\n1,2,3,4\r\n",
    ],
)
def test_read_csv_raises_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "order_items.csv").write_bytes(text.encode())
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), ORDER_ITEMS.csv_schema).collect()
