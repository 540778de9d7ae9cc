"""Builders for input table rows, with defaults so tests set only the relevant fields. All data is synthetic."""

import io
import warnings
import zipfile
from datetime import datetime, timedelta

from fundlake.vocabulary import AGGREGATE_PORTFOLIOS

SITE_ID = 900
BASE_URL = "https://stats.example"
TABLE_PATH = "/genera_xsl_v2.0.php?id="


def moment(hours: float = 0) -> datetime:
    return datetime(2025, 6, 1) + timedelta(hours=hours)


def table_link(name: str, path: str = TABLE_PATH) -> str:
    return f'<a title="Html" href="{path}{name}">Ver</a>'


def page(
    title: str | None = "Cuadro", table: str | None = None, value: str = "1.234,5"
) -> str:
    """Build an HTML page padded to pass the minimum length check."""
    heading = "" if title is None else f"<h3>{title}</h3>"
    header = "<tr><th rowspan=2>Tipo<th colspan=2>A<tr><th>MMUS$<th>%Fondo"
    table = table or f"<table>{header}<tr><td>Bonos, 1.000<td>{value}<td>-</table>"
    return f"<html><body><p>{'relleno ' * 70}</p>{heading}{table}</body></html>"


def visit(index_id: int, html: str | None, **overrides) -> dict:
    row = {
        "index_id": index_id,
        "site_id": SITE_ID,
        "dataset": AGGREGATE_PORTFOLIOS,
        "period": "202503",
        "html": html,
    }
    return (
        row
        | {
            "url": f"{BASE_URL}/portal/indice.php?x=1",
            "fetched_at": moment(),
            "status": 200,
        }
        | overrides
    )


def make_fetch(
    fetch_id: int,
    index_page: dict,
    name: str,
    content: str | bytes | None,
    path: str = TABLE_PATH,
    **overrides,
) -> dict:
    row = {
        key: index_page[key]
        for key in ("index_id", "site_id", "dataset", "period", "fetched_at")
    }
    body = content.encode() if isinstance(content, str) else content
    row |= {
        "fetch_id": fetch_id,
        "url": BASE_URL + path + name,
        "attempt": 1,
        "status": 200,
        "content": body,
    }
    return row | overrides


def make_archive(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_download(
    download_id: int, dataset: str, period: str, content: bytes | None, **overrides
) -> dict:
    row = {
        "download_id": download_id,
        "site_id": SITE_ID,
        "dataset": dataset,
        "period": period,
        "content": content,
    }
    return (
        row
        | {"fetched_at": moment(), "status": 200, "content_type": "application/zip"}
        | overrides
    )


def make_landed_file(period: str, stem: str, content: str | bytes, **overrides) -> dict:
    body = content.encode() if isinstance(content, str) else content
    row = {
        "path": f"data/s{SITE_ID}/{AGGREGATE_PORTFOLIOS}/csv/{period[:4]}/{period}/{stem}.csv",
        "content": body,
    }
    return (
        row
        | {"site_id": SITE_ID, "dataset": AGGREGATE_PORTFOLIOS, "modified_at": moment()}
        | overrides
    )


def make_long_file(file_id: int, body: str, **overrides) -> dict:
    row = {
        "file_id": file_id,
        "site_id": SITE_ID,
        "path": f"{file_id}.csv",
        "landed_at": moment(),
        "body": body,
    }
    return row | overrides


def catalogue(catalogue_id: int, body: str | None) -> dict:
    return {
        "catalogue_id": catalogue_id,
        "site_id": SITE_ID,
        "dataset": AGGREGATE_PORTFOLIOS,
        "body": body,
    }


def make_request(
    request_id: int, dataset: str | None, period: str | None = None, **overrides
) -> dict:
    row = {
        "request_id": request_id,
        "site_id": SITE_ID,
        "dataset": dataset,
        "period": period,
    }
    return row | {"requested_at": moment()} | overrides


def load(load_id: int, period: str, records: list[tuple], **overrides) -> list[dict]:
    """Build the rows of one load from (agent, metric, instrument, value) tuples."""
    base_row = {
        "load_id": load_id,
        "site_id": SITE_ID,
        "stem": "cartera",
        "period": period,
        "landed_at": moment(),
    } | overrides
    return [
        base_row
        | {"line_no": line_no}
        | dict(zip(("agent", "metric", "instrument", "value"), record))
        for line_no, record in enumerate(records, start=1)
    ]


def make_return_sheet(site_id: int, rows: list[tuple]) -> list[dict]:
    """Build a returns sheet from (date, fund A return, ...) tuples, numbering rows from below the header."""
    columns = ("date_text", "ret_a", "ret_b", "ret_c", "ret_d", "ret_e")
    return [
        {"site_id": site_id, "row_no": n} | dict(zip(columns, row))
        for n, row in enumerate(rows, start=4)
    ]


def make_asset_sheet(site_id: int, fund: str, rows: list[list]) -> list[dict]:
    return [
        {
            "site_id": site_id,
            "sheet": f"Activos Fondo Tipo {fund}",
            "row_no": row_no,
            "col_no": col_no,
            "text": text,
        }
        for row_no, row in enumerate(rows)
        for col_no, text in enumerate(row)
    ]
