"""Brute-force Python reference implementations for results that SQL cannot express."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable
from html.parser import HTMLParser
from xml.dom import minidom

MARKERS = {"chargers": "evci9001_", "vehicles": "veh0142.ods"}
NULL_TOKENS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a #N/A #NA <NA> NULL null None NaN nan -NaN -nan".split(),
}
NULL_TOKENS |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.targets = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.targets += [value or "" for name, value in attrs if name == "href"][:1]


def links(html: str | None) -> list[str]:
    parser = _AnchorParser()
    parser.feed(html or "")
    return parser.targets


def find_first_link(html: str | None, source: str) -> str | None:
    return next((link for link in links(html) if MARKERS[source] in link), None)


def release_id(link: str | None) -> str | None:
    return link.split("/")[-2] if link and "/" in link else None


def get_current_releases(fetches: Iterable[tuple]) -> list[tuple]:
    latest_pages = {
        url: html
        for _, url, _, html in sorted(fetches, key=lambda row: (row[2], row[0]))
    }
    source_links = [
        (url, source, find_first_link(html, source))
        for url, html in latest_pages.items()
        for source in MARKERS
    ]
    return [
        (url, source, link, release_id(link))
        for url, source, link in source_links
        if link
    ]


def parse_lookup_rows(files: Iterable[tuple]) -> list[tuple]:
    rows = []
    for _, content in files:
        reader = csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""))
        records = [record for record in reader if record]
        for record in records[1:]:
            fields = {
                name: text
                for name, text in zip(records[0], record)
                if text not in NULL_TOKENS
            }
            rows.append(
                tuple(
                    map(
                        fields.get,
                        ("region_ons", "region_name", "parent", "parent_ons"),
                    )
                )
            )
    return rows


def compute_distances(lookup: list[tuple]) -> dict[tuple, int]:
    """Compute the distance from each region to its descendants using breadth-first search."""
    distances = {}
    for ancestor in {row[0] for row in lookup} - {None}:
        frontier, distance = {ancestor}, 0
        while frontier:
            distances |= {(ancestor, descendant): distance for descendant in frontier}
            children = {row[0] for row in lookup if row[-1] in frontier} - {None}
            frontier, distance = {
                child for child in children if (ancestor, child) not in distances
            }, distance + 1
    return distances


def cells(path: str, content: bytes) -> list[tuple]:
    """Parse an ODS workbook into cell records using a DOM parser."""
    try:
        document = minidom.parseString(
            zipfile.ZipFile(io.BytesIO(content)).read("content.xml")
        )
    except zipfile.BadZipFile:
        return []
    records = []
    for table in document.getElementsByTagName("table:table"):
        cell_values, row_no = {}, 1
        for row in table.getElementsByTagName("table:table-row"):
            row_repeats, col_no = (
                int(row.getAttribute("table:number-rows-repeated") or 1),
                1,
            )
            for cell in row.childNodes:
                col_repeats = int(
                    cell.getAttribute("table:number-columns-repeated") or 1
                )
                if cell.hasAttribute("office:value-type"):
                    for row_offset in range(row_repeats):
                        cell_values |= {
                            (row_no + row_offset, col_no + col_offset): _parse_cell(
                                cell
                            )
                            for col_offset in range(col_repeats)
                        }
                col_no += col_repeats
            row_no += row_repeats
        records += [
            (
                path,
                table.getAttribute("table:name"),
                row_idx,
                col_idx,
                *cell_values.get((row_idx, col_idx), ("empty", None)),
            )
            for row_idx in range(
                1, max((row_idx for row_idx, _ in cell_values), default=0) + 1
            )
            for col_idx in range(1, max(col_idx for _, col_idx in cell_values) + 1)
        ]
    return records


def _parse_cell(cell) -> tuple[str, str]:
    value_type = cell.getAttribute("office:value-type")
    if value_type == "string":
        return value_type, "\n".join(
            _extract_text(node) for node in cell.childNodes if node.nodeName == "text:p"
        )
    if value_type in ("date", "time", "boolean"):
        return value_type, cell.getAttribute(f"office:{value_type}-value")
    return "number", cell.getAttribute("office:value")


def _extract_text(node) -> str:
    if node.nodeName == "text:s":
        return " " * int(node.getAttribute("text:c") or 1)
    return node.nodeValue or "".join(map(_extract_text, node.childNodes))
