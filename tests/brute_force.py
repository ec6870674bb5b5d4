"""Naive, Spark-free reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import json
import re
import zipfile
from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import urljoin

from scorebook.definitions import load_sql_definitions
from scorebook.schemas import FORMATS, INT, TABLE_SCHEMAS, STRING
from tests.support import to_dicts, make_match_file, run_sql, read_stored_rows


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.found.append([dict(attrs).get("href"), ""])
            self.inside = True

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "a"

    def handle_data(self, data):
        if self.inside:
            self.found[-1][1] += data


def links(data_dir):
    for page in read_stored_rows(data_dir, "index_pages"):
        parser = _AnchorParser()
        parser.feed(page["html"] or "")
        for position, (raw_href, text) in enumerate(parser.found, start=1):
            href = None if raw_href is None else urljoin(page["url"], raw_href)
            yield page[
                "page_id"
            ], position, text.strip(), href, href and href.rpartition("/")[2]


def collect_download_links(data_dir):
    """Group download links by file name, ordered by page ID and position."""
    links_by_name = defaultdict(list)
    for page_id, position, text, href, name in sorted(links(data_dir)):
        if text == "JSON" and (href or "").endswith((".zip", ".json")):
            links_by_name[name].append((href, page_id, position))
    return links_by_name


def names(data_dir, table):
    return {row["file_name"] for row in read_stored_rows(data_dir, table)}


def find_pending_downloads(data_dir):
    pending = names(data_dir, "wanted_archives") - names(data_dir, "fetch_ledger")
    return {
        name: file_links[-1][0]
        for name, file_links in collect_download_links(data_dir).items()
        if name in pending
    }


def unzip_download(download):
    """Return an archive's files as (source path, content) pairs, or None if it is corrupt."""
    stem = download["file_name"].rpartition(".")[0]
    try:
        archive = zipfile.ZipFile(io.BytesIO(download["content"]))
        files = [entry for entry in archive.infolist() if not entry.is_dir()]
        return [(f"{stem}/{entry.filename}", archive.read(entry)) for entry in files]
    except zipfile.BadZipFile:
        return None


def get_latest_downloads(data_dir):
    downloads = read_stored_rows(data_dir, "match_archives")
    downloads.sort(key=lambda row: (row["fetched_at"], row["archive_id"]))
    return {row["file_name"]: row for row in downloads}


def _parse_csv_value(text, data_type):
    if text == "" or data_type == STRING:
        return text or None
    return int(text.removesuffix(".0")) if data_type == INT else json.loads(text)


def parse_csv_records(export):
    """Yield each record of a CSV export as a dict, or None if it does not match the schema."""
    schema = TABLE_SCHEMAS[export["table_name"]]
    records = list(filter(None, csv.reader(io.StringIO(export["content"], newline=""))))
    for fields in records[1:]:
        try:
            pairs = zip(schema, fields, strict=True)
            yield {
                column.name: _parse_csv_value(text, column.dataType)
                for column, text in pairs
            }
        except ValueError:
            yield None


def _first_donor_value(donors, column):
    candidates = [
        (FORMATS.index(d["format"]), d["match_id"], d[column])
        for d in donors
        if d[column]
    ]
    return min(candidates)[2] if candidates else None


def _teams_key(row):
    return None if row["teams"] is None else sorted(map(repr, row["teams"]))


def _fill_missing_values(row, venue_donors, team_donors):
    city = row["city"]
    if city is None:
        preferred = [donor for donor in team_donors if donor["city"] != ""]
    else:
        preferred = [donor for donor in team_donors if city in ("", donor["city"])]
    event_name = _first_donor_value(preferred, "event_name") or _first_donor_value(
        team_donors, "event_name"
    )
    return {
        **row,
        "city": city or _first_donor_value(venue_donors, "city"),
        "event_name": row["event_name"] or event_name or row["event_name"],
        "outcome_result": row["outcome_result"]
        or (None if row["outcome_type"] is None else "win"),
    }


def repaired(raw_matches):
    """Apply all repair steps to a list of flattened matches and yield the resulting rows."""
    rows = []
    for row in raw_matches:
        matching_formats = [
            name for name in FORMATS if name in row["match_type"].lower()
        ]
        rows += [
            {**row, "format": name, "sides": _teams_key(row)}
            for name in matching_formats[:1]
        ]

    def find_donors(row, key):
        return [
            other for other in rows if row[key] is not None and other[key] == row[key]
        ]

    rows_by_event = defaultdict(list)
    for row in (
        _fill_missing_values(row, find_donors(row, "venue"), find_donors(row, "sides"))
        for row in rows
    ):
        if row["season"] is not None and row["event_name"] is not None:
            parsed_number = re.fullmatch(
                r"(\d+)(\.\d+)?", row["event_match_number"] or ""
            )
            row["event_match_number"] = parsed_number and int(parsed_number[1])
            rows_by_event[row["format"], row["season"], row["event_name"]].append(row)

    for event_rows in rows_by_event.values():
        max_number = max(row["event_match_number"] or 0 for row in event_rows)
        for row in sorted(
            event_rows, key=lambda row: (row["match_id"], row.get("file_id", 0))
        ):
            if row["event_match_number"] is None:
                row["event_match_number"] = max_number = max_number + 1
            yield {name: None if value == "" else value for name, value in row.items()}


def build_from_archives(downloads, write_tables):
    """Build the expected output from the latest download of each file name.

    Return the repaired matches keyed by (archive ID, member number), and the runs scored on each
    delivery keyed by match ID.
    """
    sorted_downloads = sorted(
        downloads, key=lambda row: (row["fetched_at"], row["archive_id"])
    )
    members = sorted(
        ((archive["archive_id"], member_number), file)
        for archive in {row["file_name"]: row for row in sorted_downloads}.values()
        for member_number, file in enumerate(unzip_download(archive) or [], start=1)
    )
    data_dir = write_tables(
        match_files=[make_match_file(n, *file) for n, (_, file) in enumerate(members)]
    )
    runs_by_match = defaultdict(list)
    for delivery in to_dicts(
        run_sql(data_dir, load_sql_definitions()["flatten_deliveries"])
    ):
        runs_by_match[delivery["match_id"]].append(delivery["runs_total"] or 0)
    matches = repaired(
        to_dicts(run_sql(data_dir, load_sql_definitions()["flatten_matches"]))
    )
    return {members[row["file_id"]][0]: row for row in matches}, runs_by_match


def diff_matches(before, after, runs_by_match):
    """Compare two :func:`build_from_archives` results and yield one change record per match."""
    for member_key, row in (before | after).items():
        if member_key in before and member_key in after:
            imputed_columns = ("city", "event_name", "event_match_number")
            action = (
                "kept"
                if all(before[member_key][c] == row[c] for c in imputed_columns)
                else "updated"
            )
        else:
            action = "inserted" if member_key in after else "removed"
        runs = runs_by_match[row["match_id"]]
        ids = dict(zip(("archive_id", "member_number"), member_key))
        yield {
            **row,
            **ids,
            "action": action,
            "deliveries": len(runs),
            "total_runs": sum(runs),
        }
