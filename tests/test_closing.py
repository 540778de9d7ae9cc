"""End-to-end tests for ingestion-to-audit workflows that need only a data directory."""

import json

import pytest

from fundlake.plans import audit, closing, page_landing, panels
from fundlake.sinks.keyed import read_current_snapshot
from fundlake.sources.folders import read_tree
from fundlake.vocabulary import AGGREGATE_PORTFOLIOS
from tests import builders as b
from tests.support import assert_rows_equal, read_files, read_report


def months(fetched: dict[str, str], published: str = "ab") -> dict:
    """Build input rows where each period links to all ``published`` tables but only those in ``fetched`` have pages."""
    visits = [
        b.visit(int(period), "".join(map(b.table_link, published)), period=period)
        for period in fetched
    ]
    pages = [(visit, name) for visit in visits for name in fetched[visit["period"]]]
    return {
        "index_pages": visits,
        "table_pages": [
            b.make_fetch(fetch_id, *page, b.page(page[1], value="-2"))
            for fetch_id, page in enumerate(pages)
        ],
    }


def test_audits_landing_dir_against_catalogues_built_from_it(spark, tables, out_dir):
    data_dir = tables(**months({"202501": "ab", "202502": "a"}))
    landing_dir = f"{out_dir}/files"
    page_landing.ingest_aggregate_portfolios(spark, data_dir, out_dir)
    audit.catalogue_build(spark, "", out_dir, folder=landing_dir)
    missing = audit.audit_missing_tables(
        spark, data_dir, folder=landing_dir, catalogue=landing_dir
    )
    assert missing.select("period", "stem").collect() == [("202502", "b")]

    site_dir = f"{landing_dir}/s{b.SITE_ID}"
    catalogue_path = f"{site_dir}/{AGGREGATE_PORTFOLIOS}/catalogues/202501.json"
    missing_for_site = audit.audit_missing_tables(
        spark, data_dir, folder=site_dir, site=b.SITE_ID, catalogue=catalogue_path
    )
    assert_rows_equal(missing_for_site, missing.collect())
    panel = panels.build_long_panel(spark, "", folder=site_dir, period="202502")
    assert panel.select("site_id", "period", "stem").distinct().collect() == [
        (0, "202502", "a")
    ]
    assert panels.page_panel(spark, data_dir, period="202502").count() == 2


def test_monthly_close_rerun_overwrites_only_requested_month(
    spark, tables, tmp_path, out_dir
):
    def run_monthly_close(rows_by_table: dict, **options) -> list:
        options |= {
            "folder": str(tmp_path / "data"),
            "site": b.SITE_ID,
            "current_month": "202502",
        }
        return sorted(
            row[2:]
            for row in closing.monthly_close(
                spark, tables(**rows_by_table), out_dir, **options
            ).collect()
        )

    assert run_monthly_close(months({"202501": "ab", "202502": "a"})) == [
        ("202501", 2, 2, "OK", [], 4, 2, 4.0),
        ("202502", 2, 1, "INCOMPLETE", ["b"], 2, 1, 2.0),
    ]
    assert json.loads(
        read_files(tmp_path / "data")[f"{AGGREGATE_PORTFOLIOS}/catalogue.json"]
    ) == ["a", "b"]
    assert [row["outcome"] for row in read_report(out_dir, "failed_links")] == [
        "failed"
    ]

    (catalogue_path := tmp_path / "given.json").write_text('["z"]')
    rerun_rows = run_monthly_close(
        months({"202502": ""}), period="202502", catalogue=str(catalogue_path)
    )
    assert rerun_rows == [("202502", 2, 0, "MISSING", [], 0, 0, 0.0)]
    assert [
        (row["stem"], row["reason"]) for row in read_report(out_dir, "files_left_out")
    ] == [("a", "superseded")]
    assert read_current_snapshot(spark, f"{out_dir}/tables/closed_panel").groupBy(
        "period"
    ).count().collect() == [("202501", 4)]
    assert read_current_snapshot(spark, f"{out_dir}/tables/closed_months").count() == 2


def test_rejects_missing_catalogue_file(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="no catalogue"):
        audit.audit_missing_tables(
            spark, tables(), catalogue=str(tmp_path / "absent.json")
        )


def test_read_tree_ignores_files_added_after_listing(spark, tmp_path):
    (dataset_dir := tmp_path / "eeff").mkdir()
    (dataset_dir / "early.csv").write_text("a")
    files = read_tree(spark, str(tmp_path))
    (dataset_dir / "late.csv").write_text("b")
    assert files.select("path", "content").collect() == [("/eeff/early.csv", b"a")]
