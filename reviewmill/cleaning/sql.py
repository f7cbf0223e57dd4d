"""DuckDB reference queries for the cleaning steps expressible in SQL, used as test oracles."""

from reviewmill.schema import HELD_OUT_FIELDS

DEDUPLICATED_REVIEWS = """
SELECT row_index, dataset_split, row_id, product_id, review_date, review_body, source_file,
    count(*) OVER copies - 1 AS duplicates_removed
FROM bronze_reviews
WINDOW copies AS (
    PARTITION BY if(dataset_split = 'train', NULL, row_index), product_id, review_date, review_body
)
QUALIFY row_number() OVER (copies ORDER BY source_file, row_index) = 1
"""


def _is_null_marker(column: str) -> str:
    return rf"regexp_full_match({column}, '(?i)[\t-\r\x85\pZ]*(nan|none|null)[\t-\r\x85\pZ]*')"


HELD_OUT_WITHOUT_NULL_MARKERS = f"""
SELECT row_index, dataset_split,
    {", ".join(f"if({_is_null_marker(name)}, NULL, {name}) AS {name}" for name in HELD_OUT_FIELDS)},
    ({" + ".join(f"if({_is_null_marker(name)}, 1, 0)" for name in HELD_OUT_FIELDS)})::BIGINT
        AS markers_replaced
FROM bronze_reviews WHERE dataset_split <> 'train'
"""
