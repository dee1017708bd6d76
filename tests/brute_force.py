"""Slow, pure-Python reference implementations used to verify the Spark XML jobs."""

import re
from xml.etree import ElementTree

from tablewright.plans.student_loads_sql import DEPARTMENT_TEXT_SCAN

_START_TAG_RE = re.compile(r"<student[\s/>]")
_SELF_CLOSING_TAG_RE = re.compile(r"""<student(\s+\w+\s*=\s*("[^"]*"|'[^']*'))*\s*/>""")


def split_records(document):
    position = 0
    while start_tag := _START_TAG_RE.search(document, position):
        if self_closing_tag := _SELF_CLOSING_TAG_RE.match(document, start_tag.start()):
            position = self_closing_tag.end()
        else:
            end = document.find("</student>", start_tag.start())
            position = len(document) if end < 0 else end + len("</student>")
        yield document[start_tag.start() : position]


def records(document):
    """Yield each record as a parsed element, or None if it is malformed."""
    for text in split_records(document):
        try:
            yield ElementTree.fromstring(text)
        except ElementTree.ParseError:
            yield None


def parse_valid_records(document):
    return [record for record in records(document) if record is not None]


def extract_raw_fields(record):
    """Return a record's attributes and child elements as ``(field name, text)`` pairs."""
    attributes = [(f"_{name}", text) for name, text in record.items()]
    return attributes + [(child.tag, "".join(child.itertext())) for child in record]


def extract_fields(record):
    return [(name, text.strip(" \t\r\n")) for name, text in extract_raw_fields(record)]


def extract_name(record):
    return next(
        (text for name, text in extract_raw_fields(record) if name == "name"), None
    )


def extract_departments(record):
    return [text for name, text in extract_fields(record) if name == "department"]


def integer(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def departments(dataset):
    """Return a mapping from department ID to its list of names."""
    names_by_id = {}
    for department_id, name in dataset.select(DEPARTMENT_TEXT_SCAN):
        if department_id is not None:
            names_by_id.setdefault(department_id, []).append(name)
    return names_by_id


def build_student_rows(documents, department_names):
    return [
        (record.get("id"), extract_name(record), department_name)
        for document in documents
        for record in parse_valid_records(document)
        for text in extract_departments(record)
        for department_name in department_names.get(integer(text), [])
    ]


def upsert(base, delta):
    delta_keys = {row[0] for row in delta} - {None}
    return [row for row in base if row[0] not in delta_keys] + delta


def apply_batches(initial_rows, deltas, department_names):
    """Upsert the delta files in batch order and return the final rows, each tagged with its source batch."""
    rows = [(*row, None) for row in initial_rows]
    for batch_no in sorted({batch_no for _, batch_no, _, _ in deltas}):
        batch_rows = build_student_rows(
            [text for _, batch, _, text in deltas if batch == batch_no],
            department_names,
        )
        rows = upsert(rows, [(*row, batch_no) for row in batch_rows])
    return rows
