"""Query functions ``(spark, data_dir)`` that run the operators over whole tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm import (
    cotraining,
    decontamination,
    html_text,
    language,
    manifest,
    packing,
    personal_data,
    pieces,
    quality_rules,
    simhash,
    toxicity,
)
from rfmlens.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its SimHash fingerprint in hex."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    sealed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(sealed).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it holds."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_contamination(docs, items)
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def certain(kind: str):
        return F.size(F.filter("_spans", lambda s: s["certain"] & (s["kind"] == kind))).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(certain(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(joined(F.filter("_spans", lambda s: s["certain"])), 256).alias("base_sha256"),
        joined(F.col("_spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def _fold(parts: int):
    """Which of ``parts`` equal groups a document belongs to, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model = language.train_language_model(docs.filter(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _fold(5) == 0
    model = toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = cotraining.score_quality(docs, cotraining.train_quality_model(docs, labels))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and back: how many ids, and digests of both."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = pieces.encode_texts(docs, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = pieces.decode_ids(coded, model_file)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def checked_manifest(docs: DataFrame) -> DataFrame:
    """A manifest of ``docs``, and whether each document with its ``current_text`` still fits it."""
    found = manifest.build_manifest(docs, "current_text")
    folded = manifest.fold_proof(F.col("current_leaf"), F.col("proof"))
    checked = found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
