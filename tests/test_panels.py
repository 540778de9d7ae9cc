"""Tests for building, upserting and reshaping the stored panels."""

from pathlib import Path

import pytest

from fundlake.operators.reshape import to_long
from fundlake.plans import panel_quality, panels
from fundlake.plans.panels_sql import CURRENT_PANEL
from fundlake.sinks import keyed
from fundlake.storage import HadoopPath
from tests import builders as b
from tests.support import (
    assert_rows_equal,
    read_dicts,
    read_files,
    read_keyed,
    read_quarantine_reasons,
)

WIDE_CSV = "Tipo,A,A\nTipo,MMUS$,%Fondo\nBonos,10,40\nBonos,15,\n"


def make_single_line_load(
    load_id: int, period: str, value: float, **overrides
) -> list[dict]:
    return b.load(load_id, period, [("A", "MMUSD", "Bonos", value)], **overrides)


def test_unreadable_wide_files_are_quarantined_and_rerun_is_idempotent(
    spark, tables, out_dir
):
    # The malformed files are synthetic.
    contents = {"a": WIDE_CSV, "b": b"\xf1", "c": "Tipo,A\n"}
    files = [
        b.make_landed_file("202010", stem, content)
        for stem, content in contents.items()
    ]
    for _ in range(2):
        assert (
            panels.build_long_panel(spark, tables(landed_files=files), out_dir).count()
            == 4
        )
    assert read_quarantine_reasons(out_dir, "wide_files") == ["no_header", "not_utf8"]
    for subdir in ("", "/version=0/dataset=carteras_inversion_agregadas/year=2020"):
        assert len(read_dicts(f"{out_dir}/tables/long_panel{subdir}")) == 4


def test_reloaded_wide_files_replace_only_their_own_rows(spark, tables, out_dir):
    initial_dir = tables(
        landed_files=[
            b.make_landed_file(period, "a", WIDE_CSV) for period in ("202010", "202011")
        ]
    )
    panels.build_long_panel(spark, initial_dir, out_dir)
    rerun_dir = tables(
        landed_files=[b.make_landed_file("202011", "a", "T,A\nT,x\ny,1")]
    )
    panel = panels.build_long_panel(spark, rerun_dir, out_dir)
    assert sorted(panel.groupBy("period").count().collect()) == [
        ("202010", 4),
        ("202011", 1),
    ]


def test_invalid_long_files_and_records_are_quarantined(spark, tables, out_dir):
    bodies = ["", "valor\n1", "PERIODO,valor\n202401,1\n202401\n2024,1"]
    data_dir = tables(
        long_files=[b.make_long_file(n, body) for n, body in enumerate(bodies)]
    )
    assert panels.append_long_files(spark, data_dir, out_dir).count() == 1
    assert read_quarantine_reasons(out_dir, "long_records") == [
        "bad_period",
        "no_header",
        "no_period_column",
        "ragged_record",
    ]


def test_overwritten_long_file_in_landing_folder_replaces_its_rows(
    spark, tmp_path, out_dir
):
    file = tmp_path / "in/s3/panel/cartera.csv"
    file.parent.mkdir(parents=True)
    for period in ("202401", "202501"):
        file.write_text(f"PERIODO,valor\n{period},1\n")
        panel = panels.append_long_files(
            spark, "", out_dir, folder=str(tmp_path / "in")
        )
        assert panel.select("site_id", "period").collect() == [(3, period)]


def test_upsert_writes_only_corrected_table_and_rerun_is_noop(spark, tables, out_dir):
    tables_dir = f"{out_dir}/tables"
    other_rows = [
        row
        for n in range(10, 60)
        for row in make_single_line_load(n, "202501", 1, stem=f"t{n}")
    ]
    panels.panel_upsert(
        spark,
        tables(panel_rows=other_rows + make_single_line_load(2, "202501", 2)),
        out_dir,
    )
    files_before = read_files(tables_dir)
    corrected_dir = tables(
        panel_rows=other_rows
        + make_single_line_load(3, "202501", 3)
        + make_single_line_load(4, "2025", 4)
    )
    assert sorted(
        row.value
        for row in panels.panel_upsert(spark, corrected_dir, out_dir).collect()
    ) == [1] * 50 + [3]
    files_after = read_files(tables_dir)
    assert files_before.items() < files_after.items()
    assert [
        row["load_id"] for row in read_dicts(f"{tables_dir}/current_panel/version=1")
    ] == [3]
    assert read_quarantine_reasons(out_dir, "panel_lines") == ["bad_period"]

    for rerun_dir in (
        corrected_dir,
        tables(panel_rows=make_single_line_load(1, "202501", 9)),
    ):
        assert panels.panel_upsert(spark, rerun_dir, out_dir).count() == 51
        assert read_files(tables_dir) == files_after


def test_interrupted_upsert_is_atomic_and_next_run_removes_uncommitted_data(
    spark, tables, out_dir, monkeypatch
):
    def fail_write(*_):
        raise InterruptedError

    january_rows = make_single_line_load(
        1, "202501", 1, stem="otra"
    ) + make_single_line_load(2, "202501", 2)
    panels.panel_upsert(spark, tables(panel_rows=january_rows), out_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "write_text", fail_write)
        panels.panel_upsert(
            spark, tables(panel_rows=make_single_line_load(3, "202501", 3)), out_dir
        )
    assert sorted(row["value"] for row in read_keyed(out_dir, "current_panel")) == [
        1,
        2,
    ]
    merged_df = panels.panel_upsert(
        spark, tables(panel_rows=make_single_line_load(4, "202502", 4)), out_dir
    )
    assert sorted(row.value for row in merged_df.collect()) == [1, 2, 4]
    assert sorted(
        row["value"] for row in read_dicts(f"{out_dir}/tables/current_panel")
    ) == [1, 2, 4]


def test_upsert_detects_value_moved_between_columns(spark, out_dir, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    table = keyed.KeyedTable(spark, out_dir, ["key"])
    schema = "key int, x string, y string, texts array<string>"
    table.upsert(
        spark.createDataFrame(
            [(1, "a", None, None), (2, None, None, ["a", None])], schema
        )
    )
    updated_rows = [(1, None, "a", None), (2, None, None, [None, "a"])]
    assert_rows_equal(
        table.upsert(spark.createDataFrame(updated_rows, schema)), updated_rows
    )


def test_wide_tables_round_trip_through_export_and_import(spark, tables, out_dir):
    lines = [
        ("A", "MMUSD", ' Bonos, "ñ"\n', 1e-7),
        ("E", "PCT", "", -2.5),
        ("B", "PCT", "", 1e21),
    ]
    panels.export_wide_tables(
        spark, tables(panel_rows=b.load(1, "202501", lines)), out_dir
    )
    imported_df = panels.import_wide_tables(spark, f"{out_dir}/reports/wide_tables")
    assert sorted(
        imported_df.select("agent", "metric", "instrument", "value").collect()
    ) == sorted(lines)


def test_import_rejects_reordered_columns(spark, tables, tmp_path, out_dir):
    panels.export_wide_tables(
        spark, tables(panel_rows=make_single_line_load(1, "202501", 1)), out_dir
    )
    (export_path,) = Path(out_dir).rglob("*.csv")
    (tmp_path / "edited.csv").write_text(
        export_path.read_text().replace("a_mmusd,a_pct", "a_pct,a_mmusd")
    )
    with pytest.raises(Exception, match="edited.csv"):
        panels.import_wide_tables(spark, str(tmp_path / "edited.csv")).collect()


def test_unpivot_splits_column_names_on_last_underscore(spark):
    df = spark.createDataFrame(
        [("Bonos", 1.0, None)],
        "label string, `VIA_NORDAL_MMUS$` double, `A_%Fondo` double",
    )
    assert to_long(df, ["label"]).collect() == [
        ("Bonos", "VIA_NORDAL", "MMUSD", 1.0),
        ("Bonos", "A", "PCT", None),
    ]
    assert to_long(df, ["label"], drop_nulls=True).count() == 1


def test_label_variants_map_to_most_common_spelling_by_load_count(spark, tables):
    labels = ["Acción A", "Acción A", "ACCION  A ", "Acción B", "Año", "Año", "Ano"]
    labels += [
        "Acciòn A",
        "Accio\N{COMBINING ACUTE ACCENT}n A",
        "AN\N{COMBINING TILDE}O",
    ]
    rows = [
        row
        for n, label in enumerate(labels)
        for row in b.load(n, "202501", [("A", "MMUSD", label, 1.0)])
    ]
    spellings = panel_quality.instrument_spellings(
        spark, tables(panel_rows=rows + [rows[2]] * 5)
    )
    canonical = dict.fromkeys([labels[2], *labels[-3:-1]], "Acción A") | {
        labels[-1]: "Año"
    }
    assert_rows_equal(
        spellings,
        [(b.SITE_ID, label, 1, spelling, 2) for label, spelling in canonical.items()],
    )
