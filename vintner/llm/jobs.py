"""One job per operator, over a folder of tables.

Each function takes ``(spark, tables_dir)``, applies its operator to every row
of its table and returns one row per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.llm import (
    chat_format,
    contamination,
    host_reputation,
    language,
    line_rules,
    main_text,
    manifest,
    near_duplicates,
    near_vectors,
    quality_model,
    sentencepieces,
    source_divergence,
    warc,
)
from vintner.llm.host_reputation import Rule
from vintner.session import materialize, new_workspace
from vintner.sources.tables import TableSet

ADDRESS_RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def clean_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of the line rules for every document."""
    judged = line_rules.clean_lines(TableSet(spark, tables_dir).documents)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on four fifths of the labelled ones."""
    t = TableSet(spark, tables_dir)
    documents = t.documents
    scored = quality_model.score_quality(documents, quality_model.fit_on_tables(documents, t.labels))
    return scored.select(
        "doc_id",
        quality_model.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted"),
    )


def piece_model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode_documents(
    spark: SparkSession, tables_dir: str, documents: DataFrame | None = None
) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    documents = TableSet(spark, tables_dir).documents if documents is None else documents
    tables = sentencepieces.PieceTables.load(piece_model_path())
    decoded = sentencepieces.encode_texts(documents, tables, with_decoded=True)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies inside benchmark windows, and of which items."""
    t = TableSet(spark, tables_dir)
    found = contamination.find_passages(t.documents, t.benchmark)
    names = F.sort_array(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def group_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles or more."""
    return near_duplicates.group_near_duplicates(TableSet(spark, tables_dir).documents, shingle_words=2, percent=80)


def summarise_chats(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from its rendered form, as counts and digests."""
    chats = chat_format.format_conversations(conversations)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = chats.withColumn("learned", chat_format.learned_text(F.col("formatted"), F.col("loss_spans")))
    return learned.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def visible_text(html: Column) -> Column:
    """A page without its scripts, styles, tags and character references."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")


def identify_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page from its text, markup, address suffix and host."""
    t = TableSet(spark, tables_dir)
    html = F.coalesce("html", F.lit(""))
    host = host_reputation.host_of(F.col("url"))
    rows = t.pages.select(
        F.col("page_id").alias("id"),
        visible_text(html).alias("text"),
        F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)).alias("declared"),
        host_reputation.suffix_of(host_reputation.domain_of(host)).alias("suffix"),
        host.alias("host"),
    )
    model = language.fit_text_model(t.documents)
    found = language.identify_languages(rows, model, new_workspace(spark, "languages"))
    return found.select(F.col("id").alias("page_id"), "language", "probability")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and describe each capture as read back from them."""
    work = new_workspace(spark, "archives")
    warc.write_archives(TableSet(spark, tables_dir).pages, f"{work}/warc", work)
    captures = warc.assemble_captures(warc.read_records(spark, f"{work}/warc"), with_payload=False)
    page = F.regexp_extract("metadata.fields", r"page: (-?\d+)", 1)
    slim = materialize(
        captures.select(
            "name",
            F.when(page != "", page).cast("long").alias("page_id"),
            F.col("response.type").alias("type"),
            F.col("response.digest").alias("digest"),
            F.col("response.payload_bytes").alias("bytes"),
            F.col("response.refers_to").alias("refers_to"),
        ),
        "captures",
        work,
    )
    original = slim.where("type = 'response'").select(
        F.col("name").alias("refers_to"), F.col("page_id").alias("original_id"), F.col("bytes").alias("original_bytes")
    )
    return slim.join(original, "refers_to", "left").select(
        "page_id",
        F.coalesce("bytes", "original_bytes").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("original_id").alias("refers_to"),
    )


def filter_page_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by address rules and by the quality of its host's pages.

    A page turned out well if the quality model, fitted on the labelled documents, would keep its text.
    """
    t = TableSet(spark, tables_dir)
    texts = t.pages.select(
        host_reputation.host_of(F.col("url")).alias("host"), visible_text(F.col("html")).alias("text")
    ).where(F.col("text").rlike(r"\S"))
    model = quality_model.fit_on_tables(t.documents, t.labels)
    scored = quality_model.score_quality(texts, model, id_col="host")
    outcomes = scored.select("host", (F.col("score") >= quality_model.THRESHOLD).alias("good"))
    records = host_reputation.host_records(outcomes, new_workspace(spark, "hosts"))
    judged = host_reputation.judge_addresses(t.pages, records, ADDRESS_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "good_rate", "surely_bad")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, from a block labeller fitted on pages with telling markup."""
    pages = TableSet(spark, tables_dir).pages
    found = main_text.extract_main_text(pages, main_text.fit_labeller(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def check_against_manifest(documents: DataFrame) -> DataFrame:
    """Fold every document, with its text as received, up to the root of the documents' manifest.

    ``text`` is what the manifest was made of, ``received_text`` what came back.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = documents.select(
        "doc_id",
        "lang",
        manifest.digest_of([*fields, F.col("text")]).alias("leaf"),
        manifest.digest_of([*fields, F.col("received_text")]).alias("received"),
    )
    proven = manifest.prove_rows(rows, leaf="leaf", tree="lang", order="doc_id")
    folded = manifest.folded_root(F.col("received"), F.col("siblings"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("siblings")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def link_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors.link_near_vectors(TableSet(spark, tables_dir).embeddings, threshold=0.98)


def audit_source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source lies from others of its language, and its most telling terms."""
    return source_divergence.audit_sources(TableSet(spark, tables_dir).documents)
