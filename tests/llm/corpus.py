"""Helpers for building small test corpora. All words are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewmill.operators.staging import create_small_table, stage

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMN_NAMES = """
    anchor block bucket budget component_id count epoch findings group ids kept n n_shingles
    n_tokens node offset parent part quality score shard start tile toxic weight _lookup_doc_id
""".split()
SYLLABLES = "ka lo mi ne su ta ri vo pe da gu zi ön é sha ble".split()
TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER_CASE))


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="site"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents() -> list[dict]:
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    texts = [
        *[
            None,
            None,
            "",
            "",
            " \t\r\n",
            "one",
            "ONE",
            "one two",
            "one\ttwo ",
            "one two three",
        ],
        *[
            base_text,
            base_text,
            base_text.replace("ka", "KA"),
            replace_random_words(base_text, 3, 1),
            replace_random_words(base_text, 4, 30),
        ],
        *[
            long_text,
            replace_random_words(long_text, 5, 200),
            f"{generate_text(6, 40)} {base_text[100:400]} {generate_text(7, 40)}",
        ],
        *[
            "a" * 3000,
            "a" * 70,
            "ab " * 900,
            "x" + " " * 500 + "y",
            "\x00 \x00\x00 \x00",
        ],
        "wide\u00a0 spaces\u3000 \u2003\nand\u0085 \x1c separators \u2028 'tis we'll 12,345.6",
        "日本語のテキスト 🙂🙂 Ünïcödé İstanbul \ufffd <|endoftext|> e\u0301 " * 3,
    ]
    rows = [make_document(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_row = make_document(500, generate_text(8, 50))
    return [
        *rows,
        *[duplicate_row, duplicate_row, make_document(None, generate_text(9, 30))],
        *[
            make_document(2**63 - 1, base_text, lang=None),
            make_document(-(2**63), generate_text(10, 30), source=None),
        ],
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    df = create_small_table(
        spark, [tuple(row.values()) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(stage(df.repartition(3)))


def drop_null_doc_ids(rows: Iterable[Mapping]) -> list[Mapping]:
    return [row for row in rows if row["doc_id"] is not None]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
