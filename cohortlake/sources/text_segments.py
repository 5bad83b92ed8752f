"""Split a CSV, JSON or XML file of any size into small documents of the same format."""

import csv
import json
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import TextIO
from xml.etree import ElementTree

RECORDS_PER_SEGMENT = 4096

# Exceptions that the splitters raise on malformed files.
PARSE_ERRORS = (ValueError, RecursionError, ElementTree.ParseError)

_READ_CHARACTERS = 1 << 20
_MAX_RECORD_SIZE = 64 << 20
_JSON_DELIMITER = re.compile(r"[ \t\r\n]*([\[,\]])[ \t\r\n]*")


def split_csv(text: TextIO) -> Iterator[str]:
    """Split CSV records into segments, repeating the header in each."""
    records = _iter_csv_records(text)
    header = next(records, "")
    return (header + "".join(chunk) for chunk in _runs(records))


def split_json(text: TextIO) -> Iterator[str]:
    """Split a top-level JSON array of objects into smaller arrays."""
    return (f"[{','.join(chunk)}]" for chunk in _runs(_iter_json_objects(text)))


def split_xml(text: TextIO) -> Iterator[str]:
    """Split the root element's children into segments, each wrapped in ``<rows>``."""
    return (
        f"<rows>{''.join(chunk)}</rows>" for chunk in _runs(_iter_xml_children(text))
    )


SPLITTERS = {"csv": split_csv, "json": split_json, "xml": split_xml}


def _runs(records: Iterable[str]) -> Iterator[list[str]]:
    while chunk := list(islice(records, RECORDS_PER_SEGMENT)):
        yield chunk


def _iter_csv_records(text: TextIO) -> Iterator[str]:
    """Yield the raw text of each record, using ``csv.reader`` only to find record boundaries."""
    lines = []

    def capture_lines() -> Iterator[str]:
        line = ""
        for part in text:
            line += part
            if line.endswith("\n"):
                lines.append(line)
                yield line.replace("\r", " ")
                line = ""
        lines.append(line)
        yield line.replace("\r", " ")

    csv.field_size_limit(2**31 - 1)
    for _ in csv.reader(capture_lines()):
        if (record := "".join(lines)) not in ("", "\n", "\r\n"):
            yield record
        lines.clear()


def _iter_json_objects(text: TextIO) -> Iterator[str]:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    buffer, pos, expected = "", 0, "["
    while True:
        delimiter = _JSON_DELIMITER.match(buffer, pos)
        if (
            delimiter
            and delimiter[1] == expected
            and buffer.startswith("{", delimiter.end())
        ):
            try:
                pos = decoder.raw_decode(buffer, delimiter.end())[1]
            except json.JSONDecodeError:
                pass
            else:
                yield buffer[delimiter.end() : pos]
                expected = ","
                continue
        # No complete object: the buffer ends mid-object, the array has ended, or it is malformed.
        if len(buffer) - pos > _MAX_RECORD_SIZE or not (
            chunk := text.read(_READ_CHARACTERS)
        ):
            break
        buffer, pos = buffer[pos:] + chunk, 0
    if re.sub(r"[ \t\r\n]+", "", buffer[pos:]) != ("[]" if expected == "[" else "]"):
        raise ValueError(f"no array of objects at {buffer[pos : pos + 80]!r}")


def _iter_xml_children(text: TextIO) -> Iterator[str]:
    open_elements = []
    for event, element in ElementTree.iterparse(text, ("start", "end")):
        if event == "start":
            open_elements.append(element)
            continue
        open_elements.pop()
        element.tag = element.tag.rpartition("}")[2]
        if len(open_elements) == 1:
            yield ElementTree.tostring(element, "unicode").replace("\r", "&#13;")
            open_elements[0].clear()
