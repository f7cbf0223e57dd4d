"""Generate small randomised tables of edge cases. All text, corrupt or not, is synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reviewmill.schema import REVIEW_FIELDS

TEXT_FRAGMENTS = [
    "good",
    "Good",
    "BEST",
    "best",
    "bestest",
    "café",
    "écran",
    "so-so",
    "mp3",
    "a_b",
    "I",
    "my",
    "Mine",
    "ébest",
    "bestér",
    "vs.",
    "vs.x",
    "compared to",
    "5 kg",
    "12.5cm",
    "10 g",
    "3 gé",
    "1,5  mm",
    "4   mm",
    "7°c",
    "50%",
    "50%x",
    "$20",
    "20 €",
    "€ 3,",
    "$1.5.7€",
    "9$a",
    "x5kg",
    "2 min",
    "2 minutes",
    "1.2.3kg",
    "привет",
    "αβγ",
    "山川",
    "かき",
    "µª",
    "𝒜𝒷",
    "😀",
    "😀😀😀",
    "ßtrß",
    "rhythm",
    "pst",
    ".",
    "...",
    "!",
    "?!",
    " ",
    "  ",
    "\t",
    "\n",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "Good. good. GOOD.",
    "&amp;",
    "<br>",
]
MARKUP_FRAGMENTS = [
    "plain",
    "Été",
    "e\N{COMBINING ACUTE ACCENT}",
    "&eacute;",
    "&amp;eacute;",
    "&lt;br&gt;",
    "&#233",
    "&#x1F600;",
    "&#0000000000000000000000065;",
    "&#999999999999999999999999;",
    "&#128;",
    "&nope;",
    "&ampx",
    "&nbsp;",
    "&",
    "<BR />",
    "<br\N{NO-BREAK SPACE}>",
    "<br/>",
    "<b>",
    "<a <br> b>",
    "<>",
    "<",
    ">",
    "ﬁ",
    "１２",
    "＜i＞",
    "…",
    "¨",
    "й",
    "한",
    " ",
    "\t",
    "\N{EM SPACE}",
    "NaN",
    "null",
]
CSV_FRAGMENTS = ["a", "b c", " ", ",", ",", '"', '"', '""', "\\", '\\"', "é"]
IDS = [None, "", " ", "007", " 7 ", "7", "\N{NO-BREAK SPACE}x", "None", "nan"]
NUMBERS = [
    None,
    "",
    "1",
    "1",
    "1",
    " 1 ",
    "1.9",
    "2",
    "3.0",
    "-0.7",
    "+2",
    ".5",
    "5.",
    "1e1",
    "1E-1",
    "0.1e1",
    "99",
    "-3.7",
    "x",
    "n/a",
    "NaN",
    "inf",
    "1d",
    "0x1",
    "1_0",
    "１",
    ".",
    "-",
    "1e",
    "1 2",
    "9007199254740993",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0.99999999999999999999999",
    "9.007199254740993e15",
    "1e19",
    "1e999999999",
    "1e-999999999",
]
DATES = [
    None,
    "",
    "2015-08-03",
    "2015-08-03",
    "2015-8-3",
    " 2015/08/3 ",
    "8/3/2015",
    "13/3/2015",
    "2015-08-03 10:11:12",
    "2015-08-03T23:59:59Z",
    "8/3/2015 9:05",
    "2015-02-29",
    "2016-02-29",
    "2015-08/03",
    "15-08-03",
    "2015",
    "2015-08",
    "20150803",
    "0000-01-01",
    "2015-08-03 and",
    "bad",
]
BOOLEAN_STRINGS = [
    None,
    "",
    "Y",
    "n",
    " yes ",
    "TRUE",
    "False",
    "t",
    "0",
    "1",
    "2",
    "maybe",
]
SPLITS = ["train", "train", "train", "test", "validation"]
FILES = [
    "a/train-1.csv",
    "B/train-1.csv",
    "é/train-1.csv",
    "😀/train-1.csv",
    "Ａ/train-1.csv",
]
SOURCE_FILE_NAMES = [
    "train-1.csv",
    "train-.csv",
    "test_hidden.csv",
    "validation_hidden.csv",
    "Train-2.csv",
    "train-3.csv.bak",
    "xtest_hidden.csv",
    "train-4.csv/notes.txt",
    "_odd: [100%+] é/train-5.csv",
]
ORIGINS = ["bronze_clean", "repaired", "Repaired", "unrepaired"]
CATEGORIES = ["en", "fr", "EN", "N_1", "negative", "unknown", "", "😀", "Ａ"]
LOAD_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def write_edge_case_tables(
    output_dir: Path, like: str, seed: int = 1, num_rows: int = 400
) -> None:
    """Write each table as Parquet, using the schema of the matching file in directory ``like``."""
    generator = _TableGenerator(seed, num_rows)
    schemas = {path.stem: pq.read_schema(path) for path in Path(like).glob("*.parquet")}
    tables = {
        "review_lines": generator.lines(),
        "dimension_files": generator.dimensions(),
        "bronze_reviews": generator.bronze(),
        "silver_reviews": generator.silver(),
        "review_annotations": generator.annotations(),
        "review_vectors": generator.vectors(),
        "feature_snapshots": generator.snapshots(schemas["feature_snapshots"]),
        "holdout_scores": generator.scores(schemas["holdout_scores"]),
    }
    for name, records in tables.items():
        generator.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schemas[name]), output_dir / f"{name}.parquet"
        )


class _TableGenerator(random.Random):
    def __init__(self, seed: int, num_rows: int):
        super().__init__(seed)
        self.rows = num_rows
        self.keys = [
            -(2**63),
            2**63 - 1,
            *self.sample(range(-num_rows, 5 * num_rows), num_rows - 2),
        ]

    def text(
        self,
        fragments: list[str],
        max_fragments: int,
        separators: tuple[str, ...] = ("",),
    ) -> str:
        sampled = self.choices(fragments, k=self.randint(0, max_fragments))
        return "".join(fragment + self.choice(separators) for fragment in sampled)

    def maybe(self, value, keep_probability: float = 0.85):
        return value if self.random() < keep_probability else None

    def raw_fields(self) -> dict:
        choices = {"row_id": IDS, "product_id": IDS, "review_date": DATES}
        numeric_fields = ["product_parent", "marketplace_id", "product_category_id"]
        choices |= dict.fromkeys(numeric_fields, NUMBERS)
        choices |= dict.fromkeys(
            ["vine", "verified_purchase", "label"], BOOLEAN_STRINGS
        )
        return {
            name: (
                self.choice(choices[name])
                if name in choices
                else self.maybe(self.text(MARKUP_FRAGMENTS, 4))
            )
            for name in REVIEW_FIELDS
        }

    def csv_line(self, fragments: list[str]) -> str:
        fields = [value or "" for value in self.raw_fields().values()]
        fields = fields[: self.choice([9, 11, 12, 12])]
        for _ in range(self.randint(0, 2)):
            fields[self.randrange(len(fields))] = self.choice(["", '"']) + self.text(
                fragments, 5
            )
        return ",".join(fields)

    def lines(self) -> list[dict]:
        lines = []
        for batch_index, prefix in enumerate(["z", "m", "a"]):
            for name in SOURCE_FILE_NAMES:
                for line_number in range(1, self.randint(2, self.rows // 10)):
                    raw_line = self.choice(
                        ["", str(self.randrange(40))]
                    ) + self.csv_line(CSV_FRAGMENTS)
                    lines.append(
                        {
                            "source_file": f"{prefix}/{name}",
                            "line_number": line_number,
                            "delivered_at": LOAD_TIMESTAMP
                            + timedelta(microseconds=batch_index // 2),
                            "raw_line": self.maybe(raw_line)
                            or self.choice(["", "  ", "\t", '"']),
                        }
                    )
        return lines

    def dimensions(self) -> list[dict]:
        categories = {
            "name": {"7": " Café\n", "1": "x", "9": "no id"},
            "id": {"1": "2.9", "7": 1, "3": 1, "4": None, "5": "x", "6": 1e1},
        }
        marketplaces = [
            {"id": 1, "name": None},
            {"id": " 3 "},
            {"name": "no id"},
            {"id": -0.5},
        ]
        return [
            {
                "file_name": "category.json",
                "json_text": json.dumps(categories, indent=1),
            },
            {
                "file_name": "marketplace.json",
                "json_text": "\n " + json.dumps(marketplaces),
            },
        ]

    def bronze(self) -> list[dict]:
        max_size_field = "x" * 131_072
        long_records = [
            f'"{max_size_field}"' + "," * 11,
            f"{max_size_field}x" + "," * 11,
            "<" * 100_000 + "," * 14,
        ]
        base_records = [self.raw_fields() for _ in range(self.rows * 3 // 4)]
        null_record = dict.fromkeys(REVIEW_FIELDS)
        rows = []
        for index in range(self.rows):
            corrupt = self.csv_line([*CSV_FRAGMENTS, "\n", "\r"]) + self.choice(
                ["", "", "\r\n"]
            )
            corrupt = self.choice(
                [None, None, None, "", " \t", corrupt, corrupt, corrupt]
            )
            rows.append(
                {
                    **(self.maybe(self.choice(base_records), 0.95) or null_record),
                    "row_index": index,
                    "dataset_split": self.choice(SPLITS),
                    "corrupt_record": (
                        long_records[index] if index < len(long_records) else corrupt
                    ),
                    "source_file": self.choice(FILES),
                    "ingested_at": LOAD_TIMESTAMP,
                    "load_date": LOAD_TIMESTAMP.date(),
                }
            )
        return rows

    def silver(self) -> list[dict]:
        def random_text(max_fragments: int) -> str | None:
            return self.maybe(
                self.text(TEXT_FRAGMENTS, max_fragments, (" ", " ", "")), 0.93
            )

        duplicate_body = random_text(12)
        rows = [
            {
                "review_key": key,
                "product_id": self.maybe("p"),
                "product_parent": self.choice(
                    [0, None, *self.choices(range(self.rows // 4), k=2)]
                ),
                "product_title": random_text(4),
                "vine": self.maybe(self.choice("YN")),
                "verified_purchase": self.maybe(self.choice("YN")),
                "review_headline": random_text(3),
                "review_body": self.maybe(random_text(14), 0.9)
                or self.choice([duplicate_body, None, "", " "]),
                "review_date": self.maybe(
                    date(2020, 2, 25) + timedelta(self.randrange(15))
                ),
                "marketplace_id": self.maybe(self.randrange(3)),
                "product_category_id": self.maybe(
                    self.choice([0, 0, 1, self.randrange(60)])
                ),
                "label": self.maybe(self.random() < 0.4),
                "dataset_split": self.choice(SPLITS),
                "source_file": self.choice(FILES),
                "line_number": self.randrange(12),
                "record_origin": self.choice(ORIGINS),
                "detected_issues": self.choice(["", " ", "a;b"]),
                "ingested_at": LOAD_TIMESTAMP,
            }
            for key in self.keys
        ]
        small_product_groups = [
            ["same words", "same words"],
            ["one text", "another thing"],
            ["lone words", None, " "],
            [None, "!"],
            ["aaa" * 400 + "\N{CYRILLIC SMALL LETTER ZHE}" * 900],
        ]
        bodies = [
            (-n, body)
            for n, group in enumerate(small_product_groups, 1)
            for body in group
        ]
        for row, (product, body) in zip(rows[2:], bodies):
            row.update(
                product_parent=product, product_category_id=product, review_body=body
            )
        return rows

    def annotations(self) -> list[dict]:
        def random_probabilities() -> dict | None:
            values = [
                self.maybe(self.choice([0.1, 0.3, 0.3, self.random()]))
                for _ in range(3)
            ]
            return self.maybe(dict(zip(["negative", "neutral", "positive"], values)))

        language_tags = [*"en en en de fr es it nl ru EN unknown".split(), "", None]
        text_parts = ["body", "headline", "first_half", "second_half"]
        return [
            {
                "review_key": key,
                "language_tag": (
                    self.choice(language_tags) if key % 50 else f"rare{key}"
                ),
                **{f"{part}_probs": random_probabilities() for part in text_parts},
            }
            for key in [*self.keys[20:], 10**9]
        ]

    def vectors(self) -> list[dict]:
        def random_embedding() -> list[float] | None:
            values = [self.gauss(3, 1 + dim) for dim in range(32)]
            return self.maybe(
                self.choice([values, values, values, [0.0] * 32, [1e-12] * 32])
            )

        embedding_columns = ["body_embedding", "headline_embedding", "title_embedding"]
        return [
            {
                "review_key": key,
                **{name: random_embedding() for name in embedding_columns},
            }
            for key in [*self.keys[:-20], 10**9]
        ]

    def any_values(self, schema: pa.Schema) -> dict:
        generators = {
            pa.float64(): lambda: self.choice(
                [0.0, -0.0, 0.1, 1e-300, -1e9, self.gauss(0, 3)]
            ),
            pa.int64(): lambda: self.randrange(5),
            pa.bool_(): lambda: self.random() < 0.5,
            pa.string(): lambda: self.choice([*CATEGORIES, f"c{self.random():.2f}"]),
        }
        return {
            field.name: self.maybe(generators[field.type]())
            for field in schema
            if field.type in generators
        }

    def snapshots(self, schema: pa.Schema) -> list[dict]:
        rows = []
        for day, keys in [(9, self.keys[: self.rows // 2]), (2, self.keys[100:])]:
            for key in keys:
                split = self.choice(SPLITS)
                rows.append(
                    {
                        **self.any_values(schema),
                        "review_key": key,
                        "load_date": date(2024, 1, day),
                        "dataset_split": split,
                        "digit_density": None,
                        "uppercase_ratio": None if split == "train" else 0.5,
                        "avg_word_length": self.maybe(0.1) if split == "train" else 0.7,
                    }
                )
        return rows

    def scores(self, schema: pa.Schema) -> list[dict]:
        rows = []
        row_counts = {
            "a": self.rows,
            "A": 30,
            "constant": 25,
            "one class": 9,
            "lone": 1,
        }
        for model, row_count in row_counts.items():
            for key in self.keys[:row_count]:
                probability = self.choice(
                    [0.0, 0.5, 1.0, 0.75, round(self.random(), 2)]
                )
                word_count = self.choice(
                    [0, 1, 10, 11, 30, 31, 80, 81, 200, 201, 99_999, 100_000]
                )
                rows.append(
                    {
                        **self.any_values(schema),
                        "review_key": key,
                        "model_name": model,
                        "y_true": 1 if model == "one class" else self.randrange(2),
                        "y_pred": 0 if model == "constant" else self.randrange(2),
                        "y_proba": 0.3 if model == "constant" else probability,
                        "log_body_word_count": self.maybe(math.log1p(word_count)),
                    }
                )
        return rows
