"""Ready-to-run corpus jobs: each takes a session and a folder of tables.

The folder holds ``documents.parquet`` and, where a job names them,
``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import staged
from ordersmith.llm.exact_dedup import find_exact_duplicates
from ordersmith.llm.languages import detect_language, fit_language_model
from ordersmith.llm.licenses import find_licenses, notices
from ordersmith.llm.manifest import build_manifest, fold, inclusion_proofs, proof_digest, row_digest
from ordersmith.llm.mixing import mix_sources
from ordersmith.llm.packing import pack_documents
from ordersmith.llm.quality import fit_quality_model, quality_score
from ordersmith.llm.secret_scan import LITERAL, find_secrets
from ordersmith.llm.simhash import find_near_duplicates
from ordersmith.llm.token_alignment import align_tokens, piece_count, score_links
from ordersmith.llm.token_files import read_token_files, write_token_files
from ordersmith.llm.url_rules import LOWER, UPPER, judge_urls
from ordersmith.llm.vector_search import find_most_similar
from ordersmith.session import scratch_path
from ordersmith.sources.tables import read_table

#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a tokenizer file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a sentencepiece model in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal text that stays for it and the size of its group."""
    found = find_exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of up to 1024 tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json(), end_id=0)
    return packed.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_group",
    )


def document_starts(found: DataFrame) -> DataFrame:
    """Position of each document of token files in the sequence of all ids, with length and checksum."""
    found = staged(
        found.select(
            F.col("id").alias("doc_id"),
            "file",
            "file_start",
            (F.length("ids") / 4).cast("long").alias("n_tokens"),
            F.crc32("ids").alias("ids_crc32"),
        ),
        "token-counts",
    )
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return found.join(before, "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to token files and report each document as the files hold it."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_json(), end_id=2)
    return document_starts(read_token_files(spark, path))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    found = find_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with sources weighted 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), weights=(1, 2, 3), most_repeats=3.0)
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def _id_hash(buckets: int) -> Column:
    """Remainder by which documents are held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    training = read_table(spark, tables_dir, "labels").where(_id_hash(3) != 1)
    model = fit_quality_model(documents, training, label_col="quality")
    return documents.select(
        "doc_id", (_id_hash(3) == 1).alias("held_out"), quality_score(documents, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learnt from four fifths of those with a known language."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_language_model(documents.where(_id_hash(5) != 0))
    found = documents.select(
        "doc_id", (_id_hash(5) == 0).alias("held_out"), detect_language(documents, model).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.mixture"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that decides."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = find_most_similar(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024.0)
    return found.withColumnRenamed("id", "vec_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a license notice, and where it is."""
    return find_licenses(read_table(spark, tables_dir, "documents"), notices(spark)).withColumnRenamed("id", "doc_id")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against one digest of the whole table.

    Where 5 divides the checksum of the id, the text is lower-cased before the proof is followed, as if
    somebody had changed it since; ``verified`` tells whether the proof still leads to the root.
    """
    documents = read_table(spark, tables_dir, "documents")
    text = F.col("text")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(_id_hash(5) == 0, row_digest(*fields, F.translate(text, UPPER, LOWER)))
    manifest = build_manifest(documents, row_digest(*fields, text), changed=changed)
    found = inclusion_proofs(manifest)
    return found.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        fold(F.coalesce("changed", "digest"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each form, a digest of their places, and all places as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda s: s["kind"] != LITERAL)
    return found.select(
        F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(places(by_form), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its pairs of ids are."""
    model = piece_model()
    found = align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_json(), model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = staged(
        found.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups"), "aligned-tokens"
    )
    return aligned.join(score_links(aligned, piece_count(model)), "row").select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
