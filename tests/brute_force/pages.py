"""Reference implementations of the jobs that process index pages and table pages."""

import re
from functools import cache
from urllib.parse import urljoin

from tests.brute_force import formats as f
from tests.support import distinct_rows

AGGREGATE = "carteras_inversion_agregadas"
_TABLE_LINK_MARKERS = {
    AGGREGATE: "genera_xsl_v2.0.php",
    "carteras_inversion": "genera_desagregada_xsl_v2.0.php",
}


def _read_successful_visits(data_dir):
    return [
        visit for visit in distinct_rows(data_dir, "index_pages") if visit.status == 200
    ]


def get_latest_visits(data_dir) -> dict:
    visits = sorted(
        _read_successful_visits(data_dir),
        key=lambda visit: (visit.fetched_at, visit.index_id),
    )
    return {
        (v.site_id, v.dataset, v.period): v
        for v in visits
        if f.is_valid_period(v.period)
    }


def _read_successful_fetches(data_dir):
    fetches = distinct_rows(data_dir, "table_pages")
    return [
        (row, f.decode_page(row.content))
        for row in fetches
        if row.status == 200 and row.content is not None
    ]


def _find_anchors(visit):
    return [
        anchor
        for anchor in f.parse_html(visit.html).find("a")
        if "href" in anchor.attributes
    ]


def _resolve_url(visit, href):
    return urljoin(
        visit.url if visit.dataset == "eeff" else urljoin(visit.url, "/"), href
    )


def _get_tab_pane_ids(anchor):
    return [
        n.get("id")
        for n in anchor.ancestors
        if n.tag == "div" and "tab-pane" in n.get("class").split()
    ]


def _get_row_label(anchor):
    rows = [node.find("td") for node in anchor.ancestors if node.tag == "tr"]
    return rows[0][1].cell_text() if rows and rows[0][1:] else None


def _get_list_item_text(anchor):
    return next(
        ("".join(node.pieces()) for node in anchor.ancestors if node.tag == "li"), None
    )


def _is_table_link(visit, anchor):
    href = anchor.get("href")
    if visit.dataset == "eeff":
        in_tab = any(
            pane_id.startswith("idu_") for pane_id in _get_tab_pane_ids(anchor)
        )
        return in_tab and "loadCuadroFecuFondo.php" in href and "tipo=html" in href
    return (
        visit.dataset in _TABLE_LINK_MARKERS
        and anchor.get("title") == "Html"
        and _TABLE_LINK_MARKERS[visit.dataset] in href
    )


def links(visit) -> list[tuple[int, str]]:
    if (
        not f.is_valid_period(visit.period)
        or visit.dataset == "eeff"
        and int(visit.period[4:]) % 3
    ):
        return []
    return list(
        enumerate(
            [
                _resolve_url(visit, a.get("href"))
                for a in _find_anchors(visit)
                if _is_table_link(visit, a)
            ],
            start=1,
        )
    )


def table_links(data_dir):
    return [
        (v.index_id, n, v.site_id, v.dataset, v.period, url)
        for v in _read_successful_visits(data_dir)
        for n, url in links(v)
    ]


def link_inventory(data_dir):
    for v in _read_successful_visits(data_dir):
        for n, a in enumerate(_find_anchors(v), start=1):
            context = (
                a.attributes.get("title"),
                f.at(_get_tab_pane_ids(a), 0),
                _get_row_label(a),
                _get_list_item_text(a),
            )
            yield v.index_id, n, v.site_id, v.dataset, v.period, a.get(
                "href"
            ), _resolve_url(v, a.get("href")), *context


def links_by_list_phrase(data_dir):
    for v in _read_successful_visits(data_dir):
        if v.dataset == AGGREGATE:
            candidates = [a for a in _find_anchors(v) if _is_table_link(v, a)]
            matches = [
                a
                for a in candidates
                if "Diversificación de instrumentos financieros"
                in (_get_list_item_text(a) or "")
            ]
            yield v.index_id, v.site_id, v.period, len(candidates), f.at(
                [_resolve_url(v, a.get("href")) for a in matches], 0
            )


def workbook_links(data_dir):
    for v in _read_successful_visits(data_dir):
        if v.dataset == "estadisticas":
            targets = [
                part.split("'")[0]
                for part in (v.html or "").split("document.location.href='")[1:]
            ]
            urls = [
                _resolve_url(v, target) for target in targets if target.endswith(".xls")
            ]
            last_positions = {
                url.rpartition("/")[2]: n for n, url in enumerate(urls, start=1)
            }
            for n, url in enumerate(urls, start=1):
                yield v.index_id, n, v.site_id, url, url.rpartition("/")[
                    2
                ], n in last_positions.values()


def decode_pages(data_dir):
    for row in distinct_rows(data_dir, "table_pages"):
        if row.content is not None:
            raw, text = row.content.decode(
                f.charset(row.content), "replace"
            ), f.decode_page(row.content)
            yield row.fetch_id, f.charset(row.content), text, sum(
                ord(c) in (0xA0, 0xC2) for c in raw
            ), len(text)


def _classify_fetch(fetch):
    if fetch.status != 200:
        return "no_answer" if fetch.status is None else "http_error"
    text = f.decode_page(fetch.content or b"")
    if len(text) < 500:
        return "too_short"
    return "ok" if "<table" in text.lower() and "<tr" in text.lower() else "no_table"


def _group_attempts_by_link(data_dir):
    fetches = sorted(
        distinct_rows(data_dir, "table_pages"),
        key=lambda row: (row.attempt, row.fetch_id),
    )
    return f.group_by(
        [row for row in fetches if row.attempt <= 3],
        lambda row: (row.index_id, row.url),
    )


@cache
def accepted(data_dir) -> dict:
    return {
        link: row
        for link, attempts in _group_attempts_by_link(data_dir).items()
        for row in reversed(attempts)
        if _classify_fetch(row) == "ok"
    }


def accepted_pages(data_dir):
    for link, attempts in _group_attempts_by_link(data_dir).items():
        fetch = accepted(data_dir).get(link)
        yield *link, fetch and fetch.fetch_id, fetch and fetch.attempt, _classify_fetch(
            fetch or attempts[-1]
        ), len(attempts)


def page_slugs(data_dir):
    return [
        (row.fetch_id, f.title(text), f.slug(f.title(text)))
        for row, text in _read_successful_fetches(data_dir)
    ]


def slug_collisions(data_dir):
    link_titles = [
        (*link, f.title(f.decode_page(row.content)))
        for link, row in accepted(data_dir).items()
    ]
    for (index_id, slug), rows in f.group_by(
        link_titles, lambda row: (row[0], f.slug(row[2]))
    ).items():
        if slug and len(rows) > 1:
            yield index_id, slug, sorted(row[1] for row in rows), len(
                {row[2] for row in rows}
            ), len(rows) - 1


def page_number_rewrite(data_dir):
    markup_pattern = r"""(?is)(<!--.*?-->|<script.*?</script>|<style.*?</style>|<[a-z/!](?:"[^"]*"|[^>])*>)"""
    for row, text in _read_successful_fetches(data_dir):
        parts = re.split(markup_pattern, text)
        n_rewritten = sum(
            not match[0].isdecimal()
            for part in parts[::2]
            for match in f.NUMBER_PATTERN.finditer(part)
        )
        parts[::2] = map(f.rewritten, parts[::2])
        yield row.fetch_id, "".join(parts), n_rewritten


def table_cells(data_dir):
    for fetch, text in _read_successful_fetches(data_dir):
        grid = f.Grid(text)
        for r, row in enumerate(grid.rows):
            yield from [
                (fetch.fetch_id, r, c, r < grid.header_rows, cell)
                for c, cell in enumerate(row)
            ]


def number_rejects(data_dir):
    cells = [
        (row, cell[-1])
        for row, text in _read_successful_fetches(data_dir)
        for cell in f.Grid(text).value_cells()
    ]
    rejects = [
        (row, text) for row, text in cells if text and f.local_number(text) is None
    ]
    for key, group in f.group_by(
        rejects, lambda cell: (cell[0].dataset, re.sub("[0-9]+", "9", cell[1]))
    ).items():
        yield *key, len(group), len({row.fetch_id for row, _ in group}), min(
            text for _, text in group
        )


def _get_page_key(row):
    return row.site_id, row.dataset, row.period, row.url


def resume_stopped_runs(data_dir):
    accepted_keys = set(map(_get_page_key, accepted(data_dir).values()))
    attempts_by_page = f.group_by(distinct_rows(data_dir, "table_pages"), _get_page_key)
    for key, visit in get_latest_visits(data_dir).items():
        for url, n in {url: n for n, url in reversed(links(visit))}.items():
            if (*key, url) not in accepted_keys:
                fetch_times = [row.fetched_at for row in attempts_by_page[*key, url]]
                reason = "failed" if fetch_times else "never_fetched"
                yield *key, url, visit.index_id, n, len(fetch_times), max(
                    fetch_times, default=None
                ), reason


def _simulate_ingestion(data_dir, dataset):
    """Return all links in write order (last write wins), and the links with a table grouped by output file."""
    rows = []
    for visit in sorted(
        _read_successful_visits(data_dir),
        key=lambda visit: (visit.fetched_at, visit.index_id),
    ):
        for n, url in links(visit) if visit.dataset == dataset else []:
            fetch = accepted(data_dir).get((visit.index_id, url))
            text = f.decode_page(fetch.content) if fetch else ""
            rows.append(
                (
                    visit,
                    n,
                    fetch,
                    fetch and (f.slug(f.title(text)) or f"cuadro_{n:02d}"),
                    f.Grid(text),
                )
            )
    return rows, f.group_by(
        [row for row in rows if row[4]],
        lambda row: (row[0].site_id, row[0].period, row[3]),
    )


def ingest_aggregate_portfolios(data_dir):
    rows, rows_by_file = _simulate_ingestion(data_dir, AGGREGATE)
    for visit, n, fetch, stem, grid in rows:
        outcome = "ok" if grid else "no_table" if fetch else "failed"
        is_latest = (
            bool(grid)
            and rows_by_file[visit.site_id, visit.period, stem][-1][4] is grid
        )
        checksum = grid.checksum() if grid else (None, None)
        yield visit.index_id, n, visit.site_id, visit.period, outcome, fetch and fetch.fetch_id, stem, *checksum, is_latest


def ingest_detailed_portfolios(data_dir):
    for key, rows in _simulate_ingestion(data_dir, "carteras_inversion")[1].items():
        _, _, fetch, _, grid = rows[-1]
        yield *key, fetch.fetch_id, len(rows) - 1, grid.header_rows, len(
            grid.body
        ), grid.width, *grid.checksum()


def ingest_financial_statements(data_dir):
    for key, rows in _simulate_ingestion(data_dir, "eeff")[1].items():
        yield from [
            (*key, *cell, f.local_number(text))
            for *cell, text in rows[-1][4].value_cells()
        ]


def monthly_close(data_dir):
    markers = {
        AGGREGATE: ["genera_xsl_v2.0.php"],
        "carteras_inversion": ["genera_desagregada_xsl_v2.0.php"],
    }
    for dataset, href_parts in (
        markers | {"eeff": ["loadCuadroFecuFondo.php", "tipo=html"]}
    ).items():
        visits = [
            v for v in distinct_rows(data_dir, "index_pages") if v.dataset == dataset
        ]
        visits = [v for v in visits if f.is_valid_period(v.period)]
        latest_visits = {
            (v.site_id, v.period): v
            for v in sorted(visits, key=lambda v: (v.fetched_at, v.index_id))
        }
        files_by_site = {}
        for (site_id, period, stem), rows in _simulate_ingestion(data_dir, dataset)[
            1
        ].items():
            files_by_site.setdefault(site_id, {}).setdefault(period, {})[stem] = rows[
                -1
            ][4]
        site_years = {(site_id, period[:4]) for site_id, period in latest_visits}
        for site_id, period in [
            (site_id, f"{year}{month:02d}")
            for site_id, year in site_years
            for month in range(1, 13)
        ]:
            visit = latest_visits.get((site_id, period))
            files_by_period = files_by_site.get(site_id, {})
            anchors, files = (
                _find_anchors(visit) if visit and visit.status == 200 else []
            ), files_by_period.get(period, {})
            n_published = sum(
                all(part in anchor.get("href") for part in href_parts)
                for anchor in anchors
            )
            mismatch_status = "INCOMPLETE" if files else "MISSING"
            status = (
                "EMPTY"
                if not n_published
                else "OK" if n_published == len(files) else mismatch_status
            )
            missing_stems = (
                sorted(files_by_period[min(files_by_period)].keys() - files.keys())
                if status == "INCOMPLETE"
                else []
            )
            cells = [
                cell
                for grid in files.values()
                if grid.header_rows == 2
                for cell in grid.value_cells()
            ]
            abs_values = [
                abs(number)
                for cell in cells
                if (number := f.local_number(cell[-1])) is not None
            ]
            if period <= "202602":
                checksum = len(cells), len(abs_values), sum(abs_values, 0.0)
                yield site_id, dataset, period, n_published, len(
                    files
                ), status, missing_stems, *checksum


def _select_monthly_tables(data_dir, predicate):
    for (site_id, dataset, period), visit in get_latest_visits(data_dir).items():
        urls = [
            _resolve_url(visit, a.get("href"))
            for a in _find_anchors(visit)
            if predicate(a)
        ]
        fetch = accepted(data_dir).get((visit.index_id, f.at(urls, 0)))
        if (
            dataset == AGGREGATE
            and fetch
            and (grid := f.Grid(f.decode_page(fetch.content)))
        ):
            yield (site_id, period), grid


def _is_spreadsheet_link(anchor):
    return "genera_xsl2xls.php" in anchor.get("href")


def first_table_panel(data_dir):
    for key, grid in _select_monthly_tables(
        data_dir, lambda anchor: anchor.get("title") == "Html"
    ):
        for *cell, subheader, text in (
            grid.value_cells() if grid.header_rows == 2 else []
        ):
            yield *key, *cell, f.metric(subheader), f.local_number(text)


def fund_portfolio_panel(data_dir):
    column_keys = [None] + [
        (fund, metric) for fund in [*"ABCDE", "TOTAL"] for metric in ("MMUSD", "PCT")
    ]
    for key, grid in _select_monthly_tables(data_dir, _is_spreadsheet_link):
        for r, c, label, _, _, text in grid.value_cells():
            if grid.width <= 13 and f.parse_lenient_number(text) is not None:
                yield *key, r, c, label, *column_keys[c], f.parse_lenient_number(text)


def fund_portfolio_wide(data_dir):
    for key, grid in _select_monthly_tables(data_dir, _is_spreadsheet_link):
        for n, row in enumerate(filter(any, grid.body)):
            yield *key, n, row[0], *[
                f.parse_lenient_number(f.at(row, c)) for c in range(1, 11)
            ]


def administrator_portfolio_panel(data_dir):
    for fund in [*"ABCDE", "TOTAL"]:
        fund_label = "total de fondos" if fund == "TOTAL" else f"fondo {fund.lower()}"
        tables = _select_monthly_tables(
            data_dir,
            lambda a: "genera_xsl" in a.get("href")
            and (_get_row_label(a) or "").lower() == fund_label,
        )
        for key, grid in tables:
            for r, c, label, header, subheader, text in grid.value_cells():
                if grid.header_rows == 2 and f.parse_lenient_number(text) is not None:
                    column_key = f.metric(f"{header or ''}_{subheader or ''}").rsplit(
                        "_", 1
                    )
                    yield *key, fund, r, c, *column_key, label, f.parse_lenient_number(
                        text
                    )


def diversification_report(data_dir):
    for key, grid in _select_monthly_tables(
        data_dir,
        lambda a: _TABLE_LINK_MARKERS[AGGREGATE] in a.get("href")
        and "rep3div" in a.get("href"),
    ):
        header = grid.rows[0]
        for n, row in enumerate(filter(any, grid.rows[1:])):
            for c in range(1, grid.width):
                occurrence = header[: c + 1].count(header[c])
                column_name = (
                    f"{header[c]}_{occurrence}"
                    if header[c] and occurrence > 1
                    else header[c]
                )
                yield *key, n, c, row[0], column_name, f.parse_lenient_number(row[c])


def _get_latest_valid_pages(data_dir):
    fetches = sorted(
        distinct_rows(data_dir, "table_pages"),
        key=lambda row: (row.fetched_at, row.fetch_id),
    )
    latest_fetches = {
        _get_page_key(row): row
        for row in fetches
        if f.is_valid_period(row.period) and _classify_fetch(row) == "ok"
    }
    return [(row, f.decode_page(row.content)) for row in latest_fetches.values()]


def page_panel(data_dir):
    for row, page in _get_latest_valid_pages(data_dir):
        grid = f.Grid(page)
        for r, c, label, header, subheader, text in grid.value_cells():
            if any(grid.rows[r]):
                yield row.fetch_id, r, c, *_get_page_key(row)[:3], header, f.metric(
                    subheader
                ), label, f.local_number(text)


def stream_page_ingest(data_dir):
    for row, page in _get_latest_valid_pages(data_dir):
        grid = f.Grid(page)
        yield *_get_page_key(row), row.fetch_id, f.slug(f.title(page)), len(
            grid.body
        ), *grid.checksum()
