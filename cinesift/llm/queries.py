"""The text operators applied to whole tables, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``embeddings.parquet`` (vec_id,
embedding) and ``pages.parquet`` (page_id, url, html).  Vocabulary files come
from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import (
    bpe, infilling, langid, manifest, mixing, packing, quality, rules, secrets, topk, urls, warc,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` equal shares a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents")
    coded = docs.select("doc_id", bpe.round_trip("text", bpe.read_ranks()).alias("coded"))
    return coded.select(
        "doc_id",
        bpe.token_count("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the model never sees the held-out third."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    model = quality.train(docs.where(~held_out), _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 1,024 tokens."""
    docs = _table(spark, data_dir, "documents")
    cut = packing.pieces(docs, bpe.read_ranks(), keep_ids=False)
    return packing.pack(cut.drop("ids"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document and whether fixed and learned rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    learned = rules.train(docs, _table(spark, data_dir, "labels"))
    counts = F.col("counts")
    too_short = counts["n_words"] < 50
    repetitive = 100 * counts["n_repeat_words"] > 50 * counts["n_words"]
    return (
        docs.select("doc_id", rules.text_counts("text").alias("counts"))
        .withColumn("base_failed", too_short | repetitive)
        .withColumn("kept", ~F.col("base_failed") & rules.verdict(counts, learned))
        .select("doc_id", "counts.*", "base_failed", "kept")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the profiles never see the held-out fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(5) == 0
    profiles = langid.train(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), langid.identify("text", profiles).alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern matches, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.secret_spans("text").alias("found"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in secrets.PATTERN_KINDS),
        F.sha2(secrets.spans_text(of_kinds(*secrets.PATTERN_KINDS)), 256).alias("base_sha256"),
        secrets.spans_text(F.col("found")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scoring other vectors for every fiftieth, components in steps of 1/256."""
    rows = _table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(finite).select("vec_id", steps.alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return urls.judge(pages).select("page_id", "host", "path", "rule", "verdict")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and list the records."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", F.col("html").alias("payload"))
    folder = warc.write(pages)
    return warc.read(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a manifest of the table, checked against a copy with lost line breaks.

    In the copy, half of the documents (by a checksum of the id) have lost the line
    breaks of their texts; those that had any no longer fold to the root.
    """
    docs = _table(spark, data_dir, "documents")
    lost = F.when(_fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    return manifest.prove(
        docs, "doc_id", "source", manifest.leaf(*columns, "text"), manifest.leaf(*columns, lost)
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for infilling, with digests of the output and of the text restored from it."""
    docs = _table(spark, data_dir, "documents")
    moved = docs.select("doc_id", infilling.fill_in_middle("text", "doc_id").alias("moved"))
    restored = infilling.restore(F.col("moved.output"), F.col("moved.form"))
    return moved.select(
        "doc_id",
        *(f"moved.{name}" for name in ("n", "form", "prefix_chars", "middle_chars")),
        F.sha2(F.col("moved.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mixing.word_count("text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
