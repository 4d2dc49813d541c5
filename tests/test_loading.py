"""Tests for ingesting exports, deliveries, catalogs and run results."""

import csv
import json
import re

import pytest

from holdfast.plans import run_history
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.sources.store import Output
from tests.support import assert_same_rows, make_customer, write_table


def make_csv_line(customer_id, **overrides) -> str:
    return ",".join(map(str, make_customer(customer_id, **overrides).values()))


# Synthetic, deliberately corrupted CSV lines mapped to their expected parse status.
EDGE_CASE_LINES = {
    make_csv_line("a", tenure="twelve"): "bad_number",
    make_csv_line("a", tenure=" 7 ", payment_method='"cash, ""mostly"""'): "ok",
    make_csv_line("a"): "repeat",
    make_csv_line(" a", contract='""', total_charges='"1,204.50"'): "ok",
    make_csv_line('""'): "no_id",
    make_csv_line("", tenure="x"): "no_id",
    make_csv_line("b", tenure=2**31): "bad_number",
    make_csv_line("c", monthly_charges="1e3"): "bad_number",
    make_csv_line("d", senior_citizen=" "): "bad_number",
    make_csv_line("e", tenure="", monthly_charges="", churn=""): "ok",
    make_csv_line("f", churn='"Yes'): "malformed",
    make_csv_line("g") + ",": "malformed",
    make_csv_line("h", contract='"' + 'long ""text"", ' * 5000 + '"'): "ok",
    make_csv_line("i", contract='5" screen'): "ok",
    "\t": "malformed",
}


def reference_parse_lines(lines):
    def parse_decimal(text):
        return (
            float(text) if text and re.fullmatch(r" *-?\d+(\.\d+)? *", text) else None
        )

    def parse_integer(text):
        return (
            int(text)
            if text
            and re.fullmatch(r" *-?\d+ *", text)
            and -(2**31) <= int(text) < 2**31
            else None
        )

    seen_ids = set()
    for line_id, text in sorted((line["line_id"], line["raw_line"]) for line in lines):
        if not text.strip(" ") or text.startswith("customerID,"):
            continue
        try:
            row = dict(
                zip(
                    CUSTOMER_COLUMNS,
                    (field or None for field in next(csv.reader([text], strict=True))),
                    strict=True,
                )
            )
        except (csv.Error, ValueError):
            yield line_id, "malformed", *[None] * 8
            continue
        parsers = {
            "senior_citizen": parse_integer,
            "tenure": parse_integer,
            "monthly_charges": parse_decimal,
        }
        if row["customer_id"] is None:
            yield line_id, "no_id", *[None] * 8
        elif any(
            row[name] is not None and parse(row[name]) is None
            for name, parse in parsers.items()
        ):
            yield line_id, "bad_number", *[None] * 8
        elif row["customer_id"] in seen_ids:
            yield line_id, "repeat", *[None] * 8
        else:
            seen_ids.add(row["customer_id"])
            account = (
                parse_integer(row["senior_citizen"]),
                parse_integer(row["tenure"]),
                row["contract"],
                row["payment_method"],
            )
            charges = (
                parse_decimal(row["monthly_charges"]),
                parse_decimal(row["total_charges"]),
            )
            yield line_id, "ok", row["customer_id"], *account, *charges, int(
                row["churn"] == "Yes"
            )


def test_best_run_registration_normalises_headers_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    results_path = tmp_path / "results.csv"
    output = Output(spark, str(tmp_path / "out"))
    results_path.write_text(
        " Run_ID ,MODEL, Test_ROC_AUC\nr1,forest,0.8\nr2,forest, 0.9\nr3,net,0.84\nr4,Dummy,0.99\nr5,net,NaN\n"
    )
    for _ in range(2):
        best_runs_df = run_history.best_run_registration(
            spark, awkward_dir, output.folder, str(results_path)
        )
        assert_same_rows(
            best_runs_df.collect(),
            [(0, "all", "forest", 0.85, "r2", 0.9, 5, "Staging")],
        )
    assert sorted(
        row.model_version for row in output.table("model_registry").read().collect()
    ) == [1, 3, 4, 5]

    results_path.write_text("run_id,model,accuracy\nr1,forest,0.8\n")
    with pytest.raises(ValueError, match="no ROC-AUC column"):
        run_history.best_run_registration(
            spark, awkward_dir, output.folder, str(results_path)
        )
