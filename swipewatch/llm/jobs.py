"""End-to-end training-data jobs over a directory of Parquet tables, one per operator.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Other columns are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from swipewatch.llm import (
    bpe,
    chat,
    collocations,
    cross_polytope,
    impact_index,
    minhash,
    packing,
    simhash,
    spelling,
    templates,
    url_filter,
)
from swipewatch.llm.language import fit_language_model, detect_language
from swipewatch.llm.toxicity import SeverityModel, fit_severity_model, predict_severity
from swipewatch.sources.filesystem import hadoop_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Conservative estimate used to size the packing shards without tokenizing the texts twice.
_BYTES_PER_TOKEN = 3
# Thresholds for severity grades 2 and 3, as multiples of the amount of abuse that makes a text toxic.
ABUSE_MULTIPLES = (3, 6)
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Size range in which a table with fewer files than cores is worth repartitioning before text processing.
_REPARTITION_BYTES_RANGE = (2 << 20, 128 << 20)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``. ``spread`` repartitions a small, unsplittable table over all cores."""
    path = f"{data_dir}/{table_name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if spread and len(df.inputFiles()) < cores:
        filesystem, location = hadoop_path(spark, path)
        if (
            _REPARTITION_BYTES_RANGE[0]
            <= filesystem.getContentSummary(location).getLength()
            <= _REPARTITION_BYTES_RANGE[1]
        ):
            return df.repartition(cores)
    return df


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the tokenizer file at ``path``, defaulting to the end-of-word BPE vocabulary in ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a severity model on ``labels.toxic``. Binary labels are refined into grades by the amount of abuse."""
    grades = read_corpus(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return fit_severity_model(
        read_corpus(spark, data_dir, "documents"), grades, split_at=ABUSE_MULTIPLES
    )


def pack_texts(
    documents: DataFrame, capacity: int = 2_048, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize texts (null as empty), append ``END_OF_DOCUMENT`` and pack them with :func:`packing.pack_sequences`."""
    vocabulary = load_vocabulary(tokenizer_file)
    end_token = lit(
        END_OF_DOCUMENT.to_bytes(vocabulary.narrowest_id.itemsize, "little")
    )
    ids = concat(bpe.encode("text", vocabulary, narrow=True), end_token)
    token_estimates = documents.agg(
        F.sum(ceil(octet_length("text") / _BYTES_PER_TOKEN)), count("*")
    ).first()
    encoded = documents.select("doc_id", ids.alias("ids"))
    chunks = packing.pack_sequences(
        encoded,
        capacity,
        id_type=vocabulary.narrowest_id,
        n_tokens=sum(filter(None, token_estimates)),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length, inferring each host's template from all of its pages."""
    pages = read_corpus(spark, data_dir, "pages", spread=True)
    articles = templates.extract_main_text(pages, templates.infer_templates(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity, grade, toxicity probability and ``toxic`` flag."""
    severity = predict_severity("text", fit_toxicity(spark, data_dir))
    graded = read_corpus(spark, data_dir, "documents", spread=True).select(
        "doc_id", severity.alias("severity")
    )
    return graded.select(
        "doc_id", "severity.*", (col("severity.grade") > 0).alias("toxic")
    )


def find_similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the approximate top ``k`` by inner product for each row whose id is a multiple of ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", col("embedding").alias("vector")
    )
    return cross_polytope.nearest_neighbours(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, str] = URL_RULES,
    labelled_urls: str | None = None,
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to a model.

    The model is trained on the Parquet table ``labelled_urls`` (url, blocked). If none is given, it is trained on
    the URLs that match a rule, labelled with that rule's verdict, and generalises to the unmatched URLs.
    """
    pages = read_corpus(spark, data_dir, "pages")
    if labelled_urls:
        labelled = spark.read.parquet(labelled_urls)
    else:
        matched_rule = url_filter.longest_matching_rule(
            url_filter.extract_host("url"), url_filter.extract_path("url"), rules
        )
        labelled = pages.select(
            "url", (matched_rule.verdict == url_filter.BLOCK).alias("blocked")
        )
    return url_filter.classify_urls(pages, rules, url_filter.fit_url_model(labelled))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are ``held_out`` from training for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    model = fit_language_model(
        read_corpus(spark, data_dir, "documents").where(~held_out)
    )
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    predictions = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        detect_language("text", model).alias("found"),
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2_048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack_texts(
        read_corpus(spark, data_dir, "documents", spread=True), capacity, tokenizer_file
    ).drop("ids")


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component of near duplicates."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    groups = simhash.find_near_duplicate_groups(documents, shingle_words, max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def format_chats(
    spark: SparkSession, data_dir: str, part_turns: int = 512
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one as ChatML, and count the characters to train on.

    A conversation with more than ``part_turns`` turns may be split between exchanges into ``n_parts`` rows.
    """
    rendered = chat.format_conversations(
        read_corpus(spark, data_dir, "conversations"), part_turns=part_turns
    )
    trained_chars = aggregate(
        "trained_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return rendered.withColumn("trained_chars", trained_chars).drop("trained_spans")


MAXIMAL_CHATS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), digested AS (
    SELECT *, sha256(length(role) || ':' || role || ':' || text) AS digest FROM turns
), prefixes AS (
    SELECT *, row_number() OVER so_far AS place, string_agg(digest) OVER so_far AS prefix,
           count(*) OVER (PARTITION BY conv_id) AS n_turns,
           coalesce(role = 'user' AND lag(role) OVER so_far <> 'user', false) AS opens
    FROM digested WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, digest)
), kept AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM prefixes
    WHERE place = n_turns AND prefix NOT IN (SELECT prefix FROM prefixes WHERE place < n_turns)
    GROUP BY prefix
), parts AS (
    SELECT *, (place - (place - opening) % 512 - 1) // 512 AS part, 1 + max(part) OVER (PARTITION BY conv_id) AS n_parts
    FROM (
        SELECT *, coalesce(max(place) FILTER (opens) OVER (PARTITION BY conv_id ORDER BY place), 1) AS opening
        FROM prefixes
    )
)
SELECT conv_id, part, n_turns, n_copies, n_parts,
       string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY place) AS text,
       coalesce(sum(length(text) + 11) FILTER (role = 'assistant'), 0)::BIGINT AS trained_chars
FROM parts JOIN kept USING (conv_id)
GROUP BY ALL
"""


def search_exact_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Find the exact top ``k`` by quantised inner product for each row whose id is a multiple of ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", impact_index.quantise("embedding", scale).alias("vector")
    )
    return impact_index.top_k(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded tokens."""
    vocabulary = load_vocabulary(tokenizer_file)
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    return documents.select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    ).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary, spelled=True), 256).alias("decoded_sha256"),
    )


def mine_collocations(
    spark: SparkSession,
    data_dir: str,
    top: int = 2_000,
    max_words: int = 3,
    min_count: int = 10,
) -> DataFrame:
    """Return each language's ``top`` collocations by association score, using exact counts over all texts."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    return collocations.find_collocations(documents, top, max_words, min_count)


_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
), counts AS (
    SELECT lang, run AS words, count(*) AS a
    FROM (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM pieces, range(1, 4) sizes(size)
    )
    GROUP BY lang, run HAVING a >= 10
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts
), weakest AS (
    SELECT c.lang, c.words, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, tail.a AS r,
        (1000000 * c.a::HUGEINT * c.a // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1 : k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 : 3]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), extensions AS (
    SELECT lang, words[k : k + 1] AS words, max(a) AS extended FROM cuts WHERE len(cuts.words) = 3 GROUP BY 1, 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest LEFT JOIN extensions USING (lang, words)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE 100 * coalesce(extended, 0) < 50 * a
QUALIFY rank <= 2000
"""


def group_spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
) -> DataFrame:
    """Map each frequent word to the much more frequent word it is a misspelling of, if any."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    words = spelling.extract_word_occurrences(documents, min_length=min_length)
    return spelling.group_variants(words, min_length, min_count, min_ratio)


def link_similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, similarity: float = 0.85
) -> DataFrame:
    """Label each document with the minimum id in its MinHash near-duplicate component, and flag the one to keep."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    return minhash.find_near_duplicate_components(
        documents, minhash.MinHashSettings(shingle_words, similarity)
    )


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', lag(word, 4) OVER w, lag(word, 3) OVER w, lag(word, 2) OVER w, lag(word) OVER w, word) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place >= least(5, n_words)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), posted AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id FROM posted one JOIN posted other USING (shingle)
    GROUP BY 1, 2 HAVING 100 * count(*) >= 85 * (max(one.n_shingles + other.n_shingles) - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

JOBS = (
    extract_articles,
    grade_toxicity,
    find_similar_embeddings,
    filter_urls,
    identify_languages,
    pack_documents,
    group_near_duplicates,
    format_chats,
    search_exact_top_k,
    encode_and_decode,
    mine_collocations,
    group_spelling_variants,
    link_similar_documents,
)
