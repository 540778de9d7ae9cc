"""Tests for audits against hand-computed results, directory listings, catalogues and connected components."""

import json
import random

import pytest

from fundlake.operators.components import find_connected_components
from fundlake.plans import audit
from fundlake.storage import Scratch
from fundlake.vocabulary import AGGREGATE_PORTFOLIOS, STATEMENTS
from tests import builders as b
from tests.support import read_files, read_report, read_quarantine_reasons


@pytest.fixture
def audited(tables) -> str:
    published = {"202001": "abc", "202003": "abc", "202004": "aab"}
    landed = {"202001": "abc", "202004": "a"}
    visits = [
        b.visit(int(month), "".join(map(b.table_link, published[month])), period=month)
        for month in published
    ]
    return tables(
        index_pages=[*visits, b.visit(1, "", dataset=STATEMENTS, period="201903")],
        landed_files=[
            b.make_landed_file(period, stem, "")
            for period, stems in landed.items()
            for stem in stems
        ],
        catalogues=[b.catalogue(1, '["c", "b", "a"]'), b.catalogue(2, "{}")],
    )


def test_monthly_statuses(spark, audited):
    coverage = audit.audit_coverage(
        spark, audited, dataset=AGGREGATE_PORTFOLIOS, current_month="202004"
    )
    assert [row[2:] for row in sorted(coverage.collect())] == [
        ("202001", True, 3, 3, "OK", 0),
        ("202002", False, 0, 0, "EMPTY", None),
        ("202003", True, 3, 0, "MISSING", 3),
        ("202004", True, 3, 1, "INCOMPLETE", 2),
    ]


def test_completeness_is_reported_to_one_decimal(spark, audited, out_dir):
    audit.audit_completeness(spark, audited, out_dir, years=("2020", "2020"))
    (year_row,) = read_report(out_dir, "completeness")
    assert (
        year_row["published"],
        year_row["landed"],
        year_row["completeness_pct"],
    ) == ("9", "4", "44.4")


def test_reports_sorted_missing_tables_and_catalogue_problems(spark, audited, out_dir):
    audit.audit_missing_tables(spark, audited, out_dir)
    missing = [
        (row["period"], row["file_name"])
        for row in read_report(out_dir, "missing_tables")
    ]
    assert missing == [("202004", "b.csv"), ("202004", "c.csv")]
    problems = {
        row["dataset"]: row["reason"]
        for row in read_report(out_dir, "catalogue_problems")
    }
    assert problems == {AGGREGATE_PORTFOLIOS: "not_a_list", STATEMENTS: "absent"}


def test_include_missing_lists_months_with_no_landed_tables(spark, audited):
    missing = audit.audit_missing_tables(
        spark, audited, years=2020, include_missing=True
    )
    assert sorted(missing.select("period", "position", "stem").collect()) == [
        ("202003", 1, "a"),
        ("202003", 2, "b"),
        ("202003", 3, "c"),
        ("202004", 1, "b"),
        ("202004", 2, "c"),
    ]


def test_detects_renumbered_table_unless_new_name_is_already_expected(spark, tables):
    expected_stems = [
        "cuadro_no_1_bonos",
        "cuadro_no_2_caja",
        "cuadro_no_3_caja",
        "cuadro_no_4_otros",
    ]
    landed = {
        "202502": expected_stems,
        "202503": ["cuadro_no_9_bonos", "cuadro_no_3_caja"],
    }
    data_dir = tables(
        index_pages=[b.visit(1, "".join(map(b.table_link, "abcd")))],
        landed_files=[
            b.make_landed_file(month, stem, f"T,A\nT,x\n{stem},1")
            for month in landed
            for stem in landed[month]
        ],
        catalogues=[b.catalogue(1, json.dumps(expected_stems))],
    )
    renamed = audit.audit_renamed_tables(spark, data_dir).select(
        "period", "stem", "landed_as"
    )
    assert renamed.collect() == [("202503", "cuadro_no_1_bonos", "cuadro_no_9_bonos")]


def test_publication_time_is_first_successful_visit_listing_a_table(spark, tables):
    link = b.table_link("a")
    responses = [("", 200), (link, 500), (link, 200), (link * 3, 200), (None, None)]
    visits = [
        b.visit(n, html, status=status, fetched_at=b.moment(24 * n))
        for n, (html, status) in enumerate(responses)
    ]
    delays = audit.publication_delays(
        spark, tables(index_pages=[*visits, b.visit(9, "", period="202504")])
    )
    assert [row[2:] for row in sorted(delays.collect())] == [
        ("202503", 5, b.moment(48), 64, 1, 3),
        ("202504", 1, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"years": (2021, 2020)},
        {"years": ("x", "y")},
        {"dataset": "x"},
        {"current_month": "2020"},
    ],
)
def test_rejects_invalid_audit_arguments(spark, audited, options):
    with pytest.raises(ValueError):
        audit.audit_coverage(spark, audited, **options)


def test_landed_items_supports_both_layouts_and_includes_empty_files(spark, tmp_path):
    content_by_path = {"2025/csv/202503/a.csv": "12", "csv/2025/202503/a.csv": "3"}
    content_by_path |= {"202503/_ñ %20.csv": "", "202503/x/a.csv": "4"}
    for path, content in content_by_path.items():
        (file := tmp_path / "s4" / STATEMENTS / path).parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_text(content)
    items = audit.landed_items(spark, "", folder=str(tmp_path))
    assert sorted(items.drop("modified_at").collect()) == [
        (4, STATEMENTS, "202503", "_ñ %20", 1, 0),
        (4, STATEMENTS, "202503", "a", 2, 3),
    ]
    assert audit.landed_items(spark, "", folder=str(tmp_path / "missing")).isEmpty()


def test_catalogue_json_round_trip(spark, tables, out_dir):
    content_by_stem = {'año "2"': "x", "a.v2": "x", "vacio": ""}
    files = [
        b.make_landed_file("202503", stem, content)
        for stem, content in content_by_stem.items()
    ]
    audit.catalogue_build(spark, tables(landed_files=files), out_dir)
    (catalogue_json,) = read_files(f"{out_dir}/files").values()
    assert (
        json.loads(catalogue_json) == ["a.v2", 'año "2"']
        and "ñ".encode() in catalogue_json
    )
    loaded = audit.catalogue_load(spark, "", out_dir, folder=f"{out_dir}/files")
    assert sorted(loaded.collect()) == [
        (b.SITE_ID, AGGREGATE_PORTFOLIOS, stem, 1)
        for stem in json.loads(catalogue_json)
    ]
    assert read_quarantine_reasons(out_dir, "catalogues") == []


def test_connected_components_merge_long_chains_across_batches(spark, session_settings):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    nodes = random.Random(1).sample([f"t{n:03d}" for n in range(150)], 150)
    chains = [(1, nodes[:100]), (1, nodes[100:]), (2, nodes[90:110])]
    edges = [(site, *pair) for site, chain in chains for pair in zip(chain, chain[1:])]
    with Scratch(spark) as staging:
        graph = spark.createDataFrame(
            [*edges, *edges[:9], (3, "x", "x")], "site int, node string, root string"
        )
        roots = find_connected_components(graph, ["site"], staging).collect()
    expected = [
        (site, node, min(chain))
        for site, chain in chains
        for node in chain
        if node != min(chain)
    ]
    assert sorted(roots) == sorted(expected)
