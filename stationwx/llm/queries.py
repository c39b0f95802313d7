"""Predefined queries over a folder of corpus Parquet tables.

Every function takes ``(spark, folder)``, applies one operator to a whole table, and returns its
result in a form that is easy to audit, with digests in place of token ids and lists. Tokenizer
files are read from ``TOKENIZER_DIR``.

The ``*_SQL`` constants are equivalent DuckDB queries, used as reference implementations in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.llm import packing, pii, token_store, top_k, toxicity
from stationwx.llm.decontaminate import find_contamination
from stationwx.llm.html_text import extract_main_text
from stationwx.llm.near_dedup import find_near_duplicates
from stationwx.llm.tables import read_table
from stationwx.llm.token_counts import count_tokens
from stationwx.llm.tokenizing import resolve_tokenizer_path
from stationwx.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from stationwx.sources.workspace import create_temp_folder

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

CONTEXT_TOKENS = 1024
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1

# Hold out 20% of the documents from training to evaluate the classifier.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
TOXIC_FROM = 0.5


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict and matching rule for each page URL. Unmatched URLs are allowed."""
    verdicts = filter_urls(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    return find_near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the unobfuscated ones."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    plain_spans = "filter(pii, s -> NOT s.disguised)"
    return pii.find_pii(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({plain_spans}, s -> s.kind = '{k}'))) AS n_{k}"
            for k in pii.PII_KINDS
        ),
        f"sha2({format_spans_sql(plain_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('pii')} AS spans",
        f"bigint(size(pii) - size({plain_spans})) AS n_disguised",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    chunks = packing.chunk_documents(docs, tokenizer_path, BYTE_END_ID, CONTEXT_TOKENS)
    digests = chunks.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return packing.pack_pieces(digests, CONTEXT_TOKENS).pieces


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from the benchmark."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    docs = read_table(spark, folder, "documents")
    store_path = create_temp_folder(spark, "tokens")
    token_store.write_token_store(
        docs, store_path, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID
    )
    stored_docs = token_store.read_token_store(spark, store_path)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbors of every twentieth embedding by quantized inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(embeddings["embedding"], 64).alias("vector")
    )
    return top_k.search_top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and how many of its characters fit in 1,024 tokens."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), CONTEXT_TOKENS
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "fit_chars",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on the training split and score every document."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = toxicity.train_toxicity(docs, labels.where(f"NOT ({HELD_OUT})"))
    return toxicity.score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXIC_FROM}) AS predicted",
    )


_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _ASCII_LOWER.format("coalesce(text, '')")

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (
    VALUES {", ".join(f"('{rule.verdict}', '{rule.host}', '{rule.path}')" for rule in URL_RULES)}
), urls AS (
    SELECT page_id,
        {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, at_word, n, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS shingle
        FROM (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS at_word, len(w) AS n
              FROM words)
    ) WHERE at_word <= greatest(n - 4, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * common >= 80 * (p.n + q.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY is_item, id ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM (SELECT is_item, id, unnest(w) AS word, unnest(range(len(w))) AS at_word, len(w) AS n
          FROM texts)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.at_word, d.at_word + least(i.n, 13))) AS hit
    FROM runs d JOIN runs i ON d.word = i.word AND starts_with(d.run, i.run)
    WHERE NOT d.is_item AND i.is_item AND i.at_word <= greatest(i.n - 13, 0)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(w) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""
