"""Jobs that run the operators with production parameters on the tables in a source directory.

``documents``  ``doc_id, text, lang, source, n_chars``: the corpus.
``labels``     ``doc_id, quality, toxic``: binary (0 or 1) labels for a subset of the documents.
``benchmark``  ``item_id, text``: evaluation items that must be excluded from training.

Each job returns one row per document, with digests in place of texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
)

from tallyhouse.llm.decontamination import flag_leaks
from tallyhouse.llm.exact_dedup import mark_exact_duplicates
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.mixing import assign_cyclic_weights, plan_mix
from tallyhouse.llm.near_dedup import find_near_duplicate_groups
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.session import new_checkpoint_path

MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.5
SHARDS = 24


def load_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's first confirmed ``license``, all confirmed ``licenses`` and all ``notices``."""
    scanned = scan_licenses(load_corpus_table(spark, source_dir, "documents"))
    confirmed = F.filter("notices", lambda notice: notice["verdict"] != "altered")[
        "license"
    ]
    licenses = array_sort(array_distinct(confirmed))
    return scanned.select(
        "doc_id",
        get(confirmed, 0).alias("license"),
        licenses.alias("licenses"),
        "notices",
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark the document to keep in each group of exact duplicates, and add the SHA-256 of each text."""
    marked = mark_exact_duplicates(
        load_corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(_text_bytes(), 256).alias("text_sha256"),
    )


def stored_token_ids(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus to a token store and read every row back with a checksum of its token ids.

    Rows are looked up by key. Those with a null id, or the same id as an earlier row, are read by stored position.
    """
    documents = load_corpus_table(spark, source_dir, "documents")
    path = target_dir or new_checkpoint_path(spark, "tokens")
    write_token_store(
        documents, path, tokenizer_path or _tokenizer("word_bpe_49k.json"), end_id
    )
    store = TokenStore.open(spark, path)
    stored = store.fetch(documents).union(store.fetch_unindexed(spark))
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 over 5-word shingles."""
    return find_near_duplicate_groups(load_corpus_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sampled word count per document for a mix of 1.5 times the corpus size, capped at two epochs."""
    documents = load_corpus_table(spark, source_dir, "documents")
    plan = plan_mix(
        documents, assign_cyclic_weights(documents, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality. Trains on those labelled 1, with a quarter ``held_out`` for evaluation."""
    documents, labels = (
        load_corpus_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, of=4)
    model = fit_quality(documents, labels.filter((col("quality") == 1) & ~held_out))
    return _select_predictions(
        score_quality(documents, model), held_out, QUALITY_THRESHOLD
    )


def shuffled_shards(
    spark: SparkSession, source_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its record size (id plus text) in bytes.

    ``law`` is the balancing strategy, always ``rows``. Changing the shard count redistributes all rows, so
    ``grown_shard`` is always null.
    """
    documents = load_corpus_table(spark, source_dir, "documents").select(
        "doc_id", "text"
    )
    return shuffle_into_shards(documents, shards).select(
        "doc_id",
        (length(_text_bytes()).cast("bigint") + 8).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's toxicity. A fifth of the labels are ``held_out`` for evaluation."""
    documents, labels = (
        load_corpus_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(documents, labels.filter(~held_out))
    return _select_predictions(
        score_toxicity(documents, model), held_out, TOXICITY_THRESHOLD
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    documents, benchmark = (
        load_corpus_table(spark, source_dir, name)
        for name in ("documents", "benchmark")
    )
    return flag_leaks(documents, benchmark)


def token_counts(
    spark: SparkSession,
    source_dir: str,
    model_path: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those exceeding the context length ``limit``."""
    documents = load_corpus_table(spark, source_dir, "documents")
    sized = documents.withColumn("n_bytes", length(_text_bytes()).cast("bigint"))
    counted = count_tokens(sized, model_path or _tokenizer("piece_bpe_32k.model"))
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _tokenizer(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
