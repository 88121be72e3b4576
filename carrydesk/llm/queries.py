"""Queries that run each operator on the full `documents` table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.llm.byte_bpe import decode_documents, encode_documents
from carrydesk.llm.corpus import in_fold, read_table
from carrydesk.llm.language_id import LanguageIdentifier
from carrydesk.llm.line_quality import LineQualityModel
from carrydesk.llm.merges import read_ranks
from carrydesk.llm.packing import PackingResult, pack_documents, explode_pieces
from carrydesk.llm.pii.examples import generate_synthetic_examples
from carrydesk.llm.pii.patterns import STRICT_KINDS
from carrydesk.llm.pii.redaction import Redactor
from carrydesk.llm.quality_rules import apply_quality_rules, learn_quality_rules
from carrydesk.llm.sharding import shard_documents, stored_size
from carrydesk.llm.simhash import near_duplicate_groups
from carrydesk.llm.token_files import read_token_files, write_token_files
from carrydesk.llm.tokenizer import DocumentEncoder, vocabulary_file
from carrydesk.session import new_temp_path


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and rejection reason, if any."""
    documents = read_table(spark, folder, "documents")
    rules = learn_quality_rules(documents, read_table(spark, folder, "labels"))
    return apply_quality_rules(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with strict match counts per kind."""
    documents = read_table(spark, folder, "documents")
    findings_df = Redactor.fit(generate_synthetic_examples(documents)).redact(documents)
    strict_findings = F.filter("findings", lambda x: x["strict"])

    def count_strict_matches(kind: str) -> Column:
        return F.size(F.filter(strict_findings, lambda x: x["kind"] == kind)).cast(
            "long"
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return findings_df.select(
        "doc_id",
        *(count_strict_matches(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        F.sha2(format_spans(strict_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def line_quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document by its line quality, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = LineQualityModel.fit(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions_df = LanguageIdentifier.fit(documents.filter(~held_out)).identify(
        documents
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def balanced_shards(spark: SparkSession, folder: str, num_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes."""
    return shard_documents(read_table(spark, folder, "documents"), num_shards).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard rebalances all the others, so no assignment is reported for that case.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed sequences of 512, 1,024 and 2,048 tokens."""
    packing = pack_documents(
        read_table(spark, folder, "documents"), packing_encoder(tokenizer_dir)
    )
    return scheduled_pieces(packing).drop("token_ids")


def packing_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the 50k byte-level tokenizer with id 1 as the end-of-document token."""
    return DocumentEncoder.from_file(
        vocabulary_file("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )


def scheduled_pieces(packing: PackingResult) -> DataFrame:
    """Return one row per piece with its token ids, checksum, and its sequence's step and device."""
    pieces_df = explode_pieces(packing.sequences).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return pieces_df.join(packing.schedule, "sequence_key").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step",
        "device",
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    ranks = read_ranks(vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded_df = encode_documents(read_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded_df = decode_documents(encoded_df, ranks)
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token files, by default to the shared directory, and read their documents back."""
    encoder = DocumentEncoder.from_file(
        vocabulary_file("word_bpe_49k.json", tokenizer_dir), 2
    )
    output_dir = output_dir or new_temp_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), encoder, output_dir)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
