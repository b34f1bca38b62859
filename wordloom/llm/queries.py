"""Predefined jobs for a training corpus. Each takes (spark, folder) and processes a full table.

Constants ending in _SQL are DuckDB reference queries for the parts of a result SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import piece_codec
from wordloom.llm.bit_slices import BitSlicedIndex
from wordloom.llm.chat_examples import audit_examples, expand_replies
from wordloom.llm.domains import read_suffix_rules
from wordloom.llm.host_reputation import ALLOW, BLOCK, UrlRule, classify_urls
from wordloom.llm.importance import ImportanceModel, resample
from wordloom.llm.jaccard_join import JaccardJoin
from wordloom.llm.mixing import Margin, mix
from wordloom.llm.ordinal_quality import QualityModel
from wordloom.llm.piece_model import PieceModel
from wordloom.llm.prefix_forest import nearest_neighbours
from wordloom.llm.secret_ledger import BASE_RULES, BlobLedger
from wordloom.llm.simhash import find_near_duplicate_groups
from wordloom.llm.site_templates import extract_main_text
from wordloom.llm.tables import read_table, read_text_table
from wordloom.llm.topics import TopicModel
from wordloom.llm.vector_codes import Codebooks
from wordloom.plans.joins import lookup_join, with_group_totals
from wordloom.plans.lineage import materialize
from wordloom.sources.filesystem import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# A page's URL path ends with the id of the document it publishes.
PUBLISHED_ID = r"^[^?#]*/([0-9]{1,18})(?:\.html?|/)?(?:[?#]|\z)"

JUNK, TOXIC, CLEAN = GRADES = range(3)
# Sources are rebalanced the most and topics the least, within a budget of 60% of all tokens.
SAMPLING_MARGINALS = (
    Margin("topic", exponent=0.9),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)
TOKEN_BUDGET = 0.6
QUERY_EVERY, NEIGHBOURS, QUANTISATION = 20, 20, 64


def url_verdicts(
    spark: SparkSession, folder: str, suffix_list: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation.

    A page counts as bad if the document it publishes is labelled junk or toxic.
    `suffix_list` is the path to a copy of the Public Suffix List.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    doc_id = F.regexp_extract("url", PUBLISHED_ID, 1).try_cast("long")
    url_doc_ids = pages.select("url", doc_id.alias("doc_id")).dropna(subset="doc_id")
    outcomes = lookup_join(url_doc_ids, read_ratings(spark, folder), ["doc_id"])
    outcomes = outcomes.select("url", (F.col("grade") < CLEAN).alias("bad"))
    suffix_rules = read_suffix_rules(spark, suffix_list) if suffix_list else None
    return classify_urls(pages, outcomes, URL_RULES, suffix_rules=suffix_rules).drop(
        "url"
    )


URL_RULE_MATCHES_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), rests AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END
        AS rest
    FROM pages
), addresses AS (
    SELECT page_id, split_part(split_part(rest, '#', 1), '?', 1) AS address FROM rests
), parts AS (
    SELECT page_id,
           translate(split_part(address, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM addresses
)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       arg_max(r.verdict, length(r.host || r.path)) AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents, raking token counts to the source, language and topic targets."""
    return mix_documents(read_text_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 inner products for every 20th vector, using an LSH forest."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, _select_query_vectors(embeddings), NEIGHBOURS)


EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
    AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def top_quantised_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 20 integer inner products for every 20th vector, quantised to 1/64."""
    embeddings = read_table(spark, folder, "embeddings")
    return BitSlicedIndex.build(embeddings, QUANTISATION).search(
        _select_query_vectors(embeddings), NEIGHBOURS
    )


TOP_QUANTISED_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
    AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def document_secrets(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Count the secrets in each document and list them as kind:start:end.

    The counts and the digest cover only the base rules. Pass a persistent `store` path for the
    ledger to make later runs incremental.
    """
    ledger = BlobLedger(spark, store or create_scratch_folder(spark, "ledger"))
    scanned = ledger.scan(read_text_table(spark, folder, "documents"), ["doc_id"])
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one training example per assistant turn, with the loss mask on that reply."""
    return expand_replies(read_table(spark, folder, "conversations"))


def audited_chat_examples(
    spark: SparkSession, folder: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Expand all conversations, and read each one back from its examples as counts and digests.

    `extra_turns` are expanded with the table, for instance to try the template on hostile text.
    """
    turns = read_table(spark, folder, "conversations")
    if extra_turns is not None:
        turns = turns.unionByName(extra_turns)
    return audit_examples(expand_replies(turns, keep_unanswered=True))


CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
          FROM conversations)
    GROUP BY conv_id
)
"""


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    extracted = extract_main_text(read_text_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_chars")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and keep flag."""
    graded = grade_documents(read_text_table(spark, folder, "documents"), folder)
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_text_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_pieces(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    documents = read_text_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(documents, model_path)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's similarity to the benchmark texts and its rank in the 10% sample."""
    documents = read_text_table(spark, folder, "documents")
    model = ImportanceModel.fit(documents, read_table(spark, folder, "benchmark"))
    return resample(documents, model)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's 16-byte code in hex, its quantisation error and its label's total error.

    Unlabelled rows form a single group. A label's total error is null if it overflows 64 bits.
    """
    embeddings = read_table(spark, folder, "embeddings")
    codebooks = Codebooks.fit(embeddings)
    label_keys = {
        "has_label": F.col("label").isNotNull(),
        "label": F.zeroifnull("label"),
    }
    encoded = materialize(
        codebooks.encode(embeddings).drop("embedding").withColumns(label_keys)
    )
    return with_group_totals(
        encoded, list(label_keys), label_error=F.try_sum("error")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and the minimum id in its connected component.

    Two documents are connected if their Jaccard similarity is at least 80%.
    """
    return JaccardJoin(read_text_table(spark, folder, "documents")).components()


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), held AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN held USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels as (doc_id, grade): junk, well written but toxic, or clean."""
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    return (
        read_table(spark, folder, "labels")
        .select("doc_id", grade.alias("grade"))
        .dropna()
    )


def grade_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Fit a quality model on the folder's labels and flag documents more likely clean than not."""
    ratings = read_ratings(documents.sparkSession, folder)
    return QualityModel.fit(documents, ratings, len(GRADES)).grade(
        documents, min_grade=CLEAN
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """Count tokens, fit a topic model, and sample documents to match SAMPLING_MARGINALS."""
    return mix(
        TopicModel.fit(documents).label(documents), SAMPLING_MARGINALS, TOKEN_BUDGET
    )


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Replace `text` with `token_ids`, a token count and a round-trip check."""
    model = PieceModel(model_path)
    checks = {
        "n_tokens": F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long"),
        "round_trip": piece_codec.decode("token_ids", model).eqNullSafe(F.col("text")),
    }
    return piece_codec.encode(documents, model).withColumns(checks).drop("text")


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
