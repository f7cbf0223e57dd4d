"""Named queries that each apply one operator to a full table and summarise its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from reviewmill.llm import recipes
from reviewmill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from reviewmill.llm.nn_descent import find_similar_vectors
from reviewmill.llm.repeated_passages import remove_repeated_passages
from reviewmill.llm.suffix_tree import SuffixTree
from reviewmill.llm.token_store import TokenStore
from reviewmill.llm.top_k import quantise_embeddings, search_top_k
from reviewmill.operators.staging import new_scratch_path
from reviewmill.sources.tables import read_balanced, read_table


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-label vectors at cosine similarity >= 0.93, marking the lowest id as kept."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and civility from its text, source and language."""
    documents = read_balanced(spark, folder, "documents")
    return recipes.classify_document_quality(
        documents, read_table(spark, folder, "labels")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document and epoch selected by the standard mixture."""
    return recipes.select_standard_mixture(read_balanced(spark, folder, "documents"))


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th vector, find the top 20 other vectors by quantised inner product."""
    vectors = quantise_embeddings(read_table(spark, folder, "embeddings"), scale=64)
    return search_top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a suffix tree on a 6/7 training split, then score all documents with it."""
    documents = read_balanced(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    tree = SuffixTree.fit(documents.filter(~is_held_out))
    return tree.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_store_checksums(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then fetch each through the index and checksum it."""
    documents = read_table(spark, folder, "documents")
    tokenizer_path = recipes.resolve_tokenizer_path(
        recipes.STORE_TOKENIZER, tokenizer_dir
    )
    store = TokenStore.write(
        documents,
        new_scratch_path(spark, "tokens"),
        tokenizer_path,
        recipes.EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.fetch(documents).select("doc_id", "start", "n_tokens", checksum)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at word-trigram Jaccard >= 0.85, marking the lowest id as kept."""
    documents = read_balanced(spark, folder, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def byte_pair_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the multilingual BPE codec and hash the ids and text."""
    codec = recipes.load_multilingual_codec(spark, tokenizer_dir)
    return codec.encode(
        read_balanced(spark, folder, "documents"), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ bytes that occur in an earlier document, and hash what remains."""
    return remove_repeated_passages(read_balanced(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
