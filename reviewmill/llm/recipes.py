"""Default document-processing settings and steps, shared by the named queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from reviewmill.errors import MissingInputError
from reviewmill.llm.bpe import BytePairCodec
from reviewmill.llm.mixing import MixtureConfig, select_mixture
from reviewmill.llm.quality import classify_quality
from reviewmill.llm.text_evidence import fit_classifiers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
STORE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2

# The sources of each curated domain. Any other source is general web text.
DOMAINS = {
    "encyclopedic": ("src1", "src2", "src3"),
    "books": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
DEFAULT_DOMAIN = "web"
MIXTURE = MixtureConfig(
    weights={
        "domain": {"web": 0.5, "encyclopedic": 0.15, "books": 0.15, "news": 0.2},
        "lang": {"en": 4.0},
    },
    share=0.8,
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise MissingInputError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def load_multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    return BytePairCodec(
        spark, resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )


def classify_document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag good-quality, non-toxic documents as kept, using source as host and language as path."""
    targets = (col("quality") == 1).alias("quality"), (col("toxic") == 0).alias(
        "civility"
    )
    classifiers = fit_classifiers(documents, labels.select("doc_id", *targets))
    return classify_quality(documents, classifiers, ["source", "lang"])


def select_standard_mixture(documents: DataFrame) -> DataFrame:
    """Sample documents according to ``MIXTURE``, deriving each one's domain from its source."""
    domain_cases = [
        when(col("source").isin(*sources), name) for name, sources in DOMAINS.items()
    ]
    domain = coalesce(*domain_cases, lit(DEFAULT_DOMAIN))
    return select_mixture(documents.withColumn("domain", domain), MIXTURE)
