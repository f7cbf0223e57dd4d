"""Row-by-row reference implementation of ingestion and cleaning, using the standard library."""

import csv
import html
import json
import re
import unicodedata
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from fnmatch import fnmatchcase
from itertools import zip_longest
from operator import itemgetter

from reviewmill.schema import REVIEW_FIELDS, TEXT_FIELDS

SPLIT_BY_FILE_PATTERN = {
    "train-*.csv": "train",
    "test_hidden.csv": "test",
    "validation_hidden.csv": "validation",
}
BOOLEAN_BY_STRING = dict.fromkeys("y yes true t 1".split(), True)
BOOLEAN_BY_STRING |= dict.fromkeys("n no false f 0".split(), False)
NULL_ISSUE_CODES = {
    "row_id": "missing_row_id",
    "product_id": "missing_product_id",
    "product_parent": "product_parent_not_numeric",
    "marketplace_id": "marketplace_id_not_numeric",
    "product_category_id": "product_category_id_not_numeric",
    "review_date": "invalid_or_missing_review_date",
    "vine": "vine_invalid_or_missing",
    "verified_purchase": "verified_purchase_invalid_or_missing",
}
ORIGINS = {
    None: ("bronze_clean", []),
    "direct": ("direct_from_corrupt_record", ["from_corrupt_record"]),
    "repaired": (
        "repaired_from_corrupt_record",
        ["from_corrupt_record", "field_count_mismatch_repaired"],
    ),
}
NULL_MARKERS = ("nan", "none", "null")
LOOKUPS = {"marketplace_id": "marketplace", "product_category_id": "category"}


def width(split: str) -> int:
    return 12 if split == "train" else 11


def split_csv_line(line: str) -> list[str]:
    fields, rest = [], line
    while rest is not None:
        quote_end = 0
        if rest.startswith('"'):
            quote_positions = (
                i for i in range(1, len(rest)) if rest[i] == '"' and rest[i - 1] != "\\"
            )
            quote_end = next(quote_positions, len(rest))
        tail, comma, remainder = rest[quote_end:].partition(",")
        is_quoted = quote_end and tail in ('"', "")
        fields.append(
            rest[1:quote_end].replace('\\"', '"')
            if is_quoted
            else rest[:quote_end] + tail
        )
        rest = remainder if comma else None
    return fields


def parse_lines(lines: list[dict]) -> list[dict]:
    rows = []
    for line in lines:
        file_name, raw_line = line["source_file"].rpartition("/")[2], line["raw_line"]
        for pattern, split in SPLIT_BY_FILE_PATTERN.items():
            if (
                fnmatchcase(file_name, pattern)
                and line["line_number"] > 1
                and raw_line.strip(" ")
            ):
                fields = [field or None for field in split_csv_line(raw_line)]
                corrupt = None if len(fields) == width(split) else raw_line
                record = dict(zip_longest(REVIEW_FIELDS, fields[: width(split)]))
                rows.append(
                    {
                        **line,
                        **record,
                        "dataset_split": split,
                        "corrupt_record": corrupt,
                    }
                )
    return rows


def bronze(lines: list[dict]) -> list[dict]:
    latest_by_key = {}
    sorted_lines = sorted(
        lines, key=itemgetter("delivered_at", "source_file", "line_number")
    )
    for index, row in enumerate(parse_lines(sorted_lines)):
        latest_by_key[row["dataset_split"], row["row_id"] or index] = {
            **row,
            "row_index": index,
        }
    return list(latest_by_key.values())


def parse_bigint(raw: str | None) -> int | None:
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (raw or "").strip(), re.ASCII
    ):
        return None
    number = Decimal(raw.strip())
    return int(number) if -(2**63) - 1 < number < 2**63 else None


def parse_date(raw: str | None) -> date | None:
    date_part = re.sub(r"[ T]\d+:[\d:]+Z?$", "", (raw or "").strip())
    for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y"):
        with suppress(ValueError):
            return datetime.strptime(date_part, date_format).date()
    return None


def parse_dimension_entries(documents: list[dict]) -> list[dict]:
    entries = []
    for document in documents:
        content = json.loads(document["json_text"])
        if isinstance(content, dict):
            ids, names = content["id"], content["name"]
            content = [
                {"id": ids[position], "name": names.get(position)} for position in ids
            ]
        entries += [
            {
                "dimension_name": document["file_name"].removesuffix(".json"),
                "entry_id": entry_id,
                "entry_name": entry.get("name"),
            }
            for entry in content
            if (entry_id := parse_bigint(str(entry.get("id")))) is not None
        ]
    return entries


def repaired(row: dict) -> dict:
    """Try to repair the row's corrupt record and return the outcome with any recovered fields."""
    if not (row["corrupt_record"] or "").strip():
        return {"outcome": None}
    try:
        (fields,) = csv.reader([row["corrupt_record"]])
    except csv.Error:
        return {"outcome": "csv_parse_exception"}
    fields, outcome = [field.strip() for field in fields], "direct"
    while len(fields) > width(row["dataset_split"]):
        fields[7:9], outcome = [f"{fields[7]},{fields[8]}"], "repaired"
    if len(fields) < width(row["dataset_split"]):
        return {"outcome": "too_few_fields_unrecoverable"}
    return {"outcome": outcome, **dict(zip_longest(REVIEW_FIELDS, fields))}


def normalise_text(raw: str, strip_accents: bool) -> str | None:
    text = " ".join(
        re.split("<[^>]+>", " ".join(re.split(r"(?i)<br\s*/?>", html.unescape(raw))))
    )
    decomposed = unicodedata.normalize("NFD", text)
    chars = (
        char
        for char in decomposed
        if not strip_accents or unicodedata.category(char) != "Mn"
    )
    return " ".join(unicodedata.normalize("NFKC", "".join(chars)).split()) or None


def clean_row(row: dict) -> dict:
    """Return the row with typed fields, normalised text and the ``*_changed`` flags."""
    result = dict(row)
    for name in ("row_id", "product_id"):
        result[name] = (row[name] or "").strip() or None
    for name in ("product_parent", *LOOKUPS):
        result[name] = parse_bigint(row[name])
    for name in ("vine", "verified_purchase", "label"):
        flag = BOOLEAN_BY_STRING.get((row[name] or "").strip().lower())
        result[name] = flag if name == "label" else {True: "Y", False: "N"}.get(flag)
    for prefix, name in TEXT_FIELDS.items():
        result[name] = normalise_text(row[name] or "", result["marketplace_id"] == 1)
        result[f"{prefix}_changed"] = (result[name] or "") != (row[name] or "")
    result["review_date"] = parse_date(row["review_date"])
    return result if row["dataset_split"] == "train" else {**result, "label": None}


def validate_rows(bronze_rows: list[dict], documents: list[dict]) -> list[dict]:
    """Repair and clean every row, adding ``rejected``, ``record_origin`` and ``detected_issues``."""
    valid_keys = {
        (entry["dimension_name"], entry["entry_id"])
        for entry in parse_dimension_entries(documents)
    }
    rows = [clean_row({**row, **repaired(row)}) for row in bronze_rows]
    for row in rows:
        is_train = row["dataset_split"] == "train"
        outcome = row["outcome"]
        unrepaired_codes = ["corrupt_record_unrepaired_kept", outcome]
        origin, issue_codes = ORIGINS.get(
            outcome, ("bronze_clean_from_corrupt_record_kept", unrepaired_codes)
        )
        changed_fields = [
            name for prefix, name in TEXT_FIELDS.items() if row[f"{prefix}_changed"]
        ]
        issue_codes = [
            *issue_codes,
            *(code for name, code in NULL_ISSUE_CODES.items() if row[name] is None),
            *(f"text_cleaned_{name}" for name in changed_fields),
            *(
                f"{name}_unknown"
                for name, dimension in LOOKUPS.items()
                if row[name] is not None and (dimension, row[name]) not in valid_keys
            ),
            *(
                ["label_invalid_or_missing"]
                if is_train and row["label"] is None
                else []
            ),
        ]
        row.update(
            rejected=is_train and outcome not in ORIGINS,
            record_origin=origin,
            detected_issues=";".join(sorted(issue_codes)),
            line_number=row["row_index"],
        )
    return rows


def silver(validated_rows: list[dict]) -> list[dict]:
    rows_by_key = {}
    for row in sorted(validated_rows, key=itemgetter("source_file", "row_index")):
        if row["dataset_split"] != "train":
            null_fields = [
                name for name in REVIEW_FIELDS if str(row[name]).lower() in NULL_MARKERS
            ]
            rows_by_key[row["row_index"]] = {**row, **dict.fromkeys(null_fields)}
        elif not row["rejected"]:
            rows_by_key.setdefault(
                (row["product_id"], row["review_date"], row["review_body"]), row
            )
    return list(rows_by_key.values())


def build_quarantine_rows(validated_rows: list[dict]) -> list[dict]:
    return [
        {
            **row,
            "rejection_reasons": row["outcome"],
            "raw_record": row["corrupt_record"][:1000],
        }
        for row in validated_rows
        if row["rejected"]
    ]
