"""CSV exports give exactly the tables they were written from, and every job takes them."""

from __future__ import annotations

import csv
import os

import pytest

from cartwise.plans import stages
from cartwise.sources.schemas import RAW_ORDER_TABLES
from cartwise.sources.tables import MissingColumnError, column_figures, load_basket_tables, read_table
from conftest import assert_same_rows, run_sql

# Made up: names with everything that a careless CSV reader loses.
NAMES = [None, "", " both ends ", '"', '""', 'a "quoted" word', "comma, comma", "back\\slash", "ends in \\", "\\",
         "line\nbreak", "windows\r\nbreak", "old\rbreak", "\ttab\t", "null", "NaN", "#hash", "'", "中文 é \U0001f600",
         "﻿mark", "a b", "x" * 5000, "same", "same"]


def write_csv(path: str, header: list[str], rows: list[list], line_end: str = "\n") -> None:
    """Null as nothing, text always in quotes, so that an empty text differs from null."""
    with open(path, "w", encoding="utf-8", newline="") as f:
        writer = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end)
        writer.writerow(header)
        writer.writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_character_survives(spark, tmp_path, line_end):
    rows = [[i, name, 1, 2, "extra\nline"] for i, name in enumerate(NAMES)]
    order = [4, 2, 0, 3, 1]  # neither the declared order nor only the declared columns
    header = ["product_id", "product_name", "aisle_id", "department_id", "note"]
    write_csv(tmp_path / "products.csv", [header[i] for i in order], [[r[i] for i in order] for r in rows], line_end)
    got = read_table(spark, str(tmp_path), "products").orderBy("product_id").collect()
    assert [tuple(r) for r in got] == [tuple(r[:4]) for r in rows]


def test_missing_column_is_named(spark, tmp_path):
    write_csv(tmp_path / "aisles.csv", ["aisle_id", "name"], [[1, "x"]])
    with pytest.raises(MissingColumnError, match="aisles.*aisle"):
        read_table(spark, str(tmp_path), "aisles")


@pytest.fixture(scope="module")
def exported(spark, odd_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("export"))
    for name in RAW_ORDER_TABLES:
        df = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        write_csv(os.path.join(out, f"{name}.csv"), df.columns, [list(r) for r in df.collect()])
    return out


def test_import_keeps_all_figures(spark, odd_dir, exported, tmp_path):
    expected = run_sql(odd_dir, stages.IMPORT_FIGURES_SQL)
    assert_same_rows(stages.run_import(spark, exported, str(tmp_path)), expected)
    assert_same_rows(column_figures(load_basket_tables(spark, odd_dir)), expected)


def test_preprocessing_from_csv_gives_the_same_pairs(spark, odd_dir, exported, tmp_path):
    pairs = [stages.run_preprocess(spark, folder, str(tmp_path / name), on_invalid="quarantine")
             for name, folder in (("csv", exported), ("parquet", odd_dir))]
    assert pairs[0].count() == pairs[1].count() > 0
    assert pairs[0].exceptAll(pairs[1]).isEmpty()
