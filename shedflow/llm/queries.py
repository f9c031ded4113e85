"""Queries that apply each operator, with its production settings, to a full table in a corpus directory."""

import datetime
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shedflow.llm import (
    chat_format,
    html_templates,
    language_id,
    mixing,
    packing,
    quality,
    top_k,
    toxicity,
    warc,
)
from shedflow.llm.clustering import cluster_vectors
from shedflow.llm.hard_negatives import mine_hard_negatives
from shedflow.llm.jaccard import JaccardJoin
from shedflow.llm.reply_trees import conversation_paths
from shedflow.llm.segmentation import count_unigrams
from shedflow.llm.texts import use_small_batches
from shedflow.llm.tokenizing import tokenize
from shedflow.llm.url_filter import (
    BLOCKED_KEYWORDS,
    classify_urls,
    label_by_keywords,
    split_urls,
    train_url_model,
)
from shedflow.llm.vectors import quantize
from shedflow.sources.scratch import scratch_path

# Hold out one in five documents from training for model evaluation.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"

MIX_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = {"budget_ratio": 1.5, "max_passes": 2}
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
URL_RULES = [
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
]

# Matches the non-text parts of a page: scripts, styles, tags and character references.
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^>]*+>?|&#?\w++;"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Configure the session for long texts and read a corpus table."""
    use_small_batches(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity_model(docs, labels.where(f"NOT {HELD_OUT}"))


def fit_language_model(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.train_language_model(docs.where(f"NOT {HELD_OUT}"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, corpus_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, corpus_dir, "labels"))
    return _with_held_out(toxicity.score_toxicity(docs, model))


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, corpus_dir, "documents")
    return _with_held_out(
        language_id.identify_languages(docs, fit_language_model(docs))
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the quality metrics and verdict for each document."""
    return quality.evaluate_quality(read_table(spark, corpus_dir, "documents"))


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates."""
    return JaccardJoin(read_table(spark, corpus_dir, "documents")).components()


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    docs = read_table(spark, corpus_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, MIX_WEIGHTS), **MIX_SETTINGS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packing_manifest(read_table(spark, corpus_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with a checksum instead of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = _tokenize_docs(docs, tokenizer_dir)
    return packing.pack(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_LENGTH
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by ``packing_manifest``, including their token ids."""
    return packing.pack_sequences(_tokenize_docs(docs, tokenizer_dir), SEQUENCE_LENGTH)


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th id by quantized inner product, excluding self-matches."""
    vectors = quantize(read_table(spark, corpus_dir, "embeddings"))
    return top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=16, three iterations) with a digest of its centroid."""
    assignments, clusters = cluster_vectors(
        quantize(read_table(spark, corpus_dir, "embeddings"), 64), k=16, rounds=3
    )
    digest = (
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    cluster_stats = F.broadcast(
        clusters.selectExpr("cluster", "cluster_inertia", "inertia", digest)
    )
    return assignments.join(cluster_stats, "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def hard_negative_triples(embeddings: DataFrame) -> DataFrame:
    """For every 100th id and each of its five positives, mine five negatives that score up to 20% lower."""
    vectors = quantize(embeddings, 256, "label")
    return mine_hard_negatives(
        vectors.where("vec_id % 100 = 0"), vectors, 5, 5, window=(80, 100)
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using a vocabulary from the page texts and keyword labels."""
    pages = read_table(spark, corpus_dir, "pages")
    texts = pages.select(F.regexp_replace("html", _MARKUP, " ").alias("text"))
    urls = split_urls(pages, count_unigrams(texts, BLOCKED_KEYWORDS))
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return classify_urls(urls, rules, train_url_model(label_by_keywords(urls)))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_templates.extract_main_text(read_table(spark, corpus_dir, "pages"))


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the scratch directory, then read them back and list their records."""
    captures = read_table(spark, corpus_dir, "pages").select(
        "page_id",
        "url",
        F.lit(datetime.datetime.now(datetime.UTC)).alias("captured_at"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        F.col("html").alias("payload"),
    )
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(captures, archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir),
        payload_bytes="bigint(length(payload))",
        found_digest=warc.payload_digest("payload"),
        response_id="page_id",
    )
    return records.selectExpr(
        "page_id",
        "payload_bytes",
        "found_digest AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response_id, NULL) AS refers_to",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows, then summarize each conversation's parsed text and loss mask."""
    formatted = chat_format.format_conversations(conversation_paths(conversations))
    transcript = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return chat_format.parse_conversations(formatted).selectExpr(
        "tree_id AS conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def _tokenize_docs(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        SEQUENCE_LENGTH,
    )


def _with_held_out(df: DataFrame) -> DataFrame:
    return df.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "* EXCEPT (doc_id)")
