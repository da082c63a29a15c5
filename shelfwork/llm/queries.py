"""Queries that run each corpus operator on a directory of tables with its production parameters."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, expr, inline, lit, struct, try_sum

from shelfwork.llm.alignment import align_tokens, count_links, link_support
from shelfwork.llm.decontamination import find_contamination
from shelfwork.llm.embedding_duplicates import group_similar_embeddings
from shelfwork.llm.language_model import train_and_score
from shelfwork.llm.mixing import mix_sources, assign_round_robin_weights
from shelfwork.llm.near_duplicates import group_near_duplicates
from shelfwork.llm.packing import pack_documents
from shelfwork.llm.quality import classify_quality
from shelfwork.llm.secrets import SECRET_PATTERNS, scan_secrets
from shelfwork.llm.sharding import assign_shards
from shelfwork.llm.urls import classify_urls
from shelfwork.llm.vector_codes import quantize_vectors
from shelfwork.llm.warc_reader import list_captures, read_archives
from shelfwork.llm.warc_writer import write_archives
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize, scratch_path

# The crawl policy, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's verdict and the matching rule for each page.

    URLs blocked by the rules form a blocklist, so a page cannot bypass them through a variant of its URL, such as
    one with a port or a username.
    """
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules))
        .toDF("verdict", "host", "path")
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), rules, block_respellings=True
    ).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on heuristic labels for the same documents."""
    return classify_quality(read_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that have the same label and a cosine similarity of at least 0.98."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of nearly equal byte size; ``slot`` is its position in the shard."""
    manifest = assign_shards(
        read_table(spark, data_dir, "documents"),
        scratch_path(spark, "shard-map"),
        n_shards=24,
    )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of pattern matches, and spans for all findings."""
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    pattern_spans = spans_template.format(
        "filter(spans, span -> span.kind != 'entropy')"
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{pattern.kind}'))) AS n_{pattern.kind}"
            for pattern in SECRET_PATTERNS
        ),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood under a language model trained with one seventh of the documents held out."""
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model, scores = train_and_score(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "context_gain",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the captures."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return list_captures(read_archives(spark, archive_dir, with_payloads=False))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers, and measure the corpus-wide frequency of its links."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"))
    with_digest = aligned.withColumn(
        "groups_sha256", expr("if(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")
    alignments = materialize(with_digest, compression="zstd")
    return link_support(alignments, count_links(alignments)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector to eight codebook indices, and report the quantization error per vector and per label."""
    quantized = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    codes = quantized.codes.withColumn("label", struct("label"))
    label_errors = materialize(
        codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = sha256(",".join(map(str, quantized.codebooks.flat)).encode()).hexdigest()
    return spread_join(codes, label_errors, "label", by="vec_id").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix 1.5x the corpus size, with round-robin source weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), budgets=[1.5], max_epochs=2
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
