"""DuckDB SQL fragments shared by the queries' SQL statements."""


def tokenize(text_expr: str) -> str:
    """Return SQL that splits text into a list of lowercase words.

    DuckDB lowercases U+0130 to a plain "i", so that character is replaced explicitly.
    """
    return f"regexp_extract_all(lower(replace(coalesce({text_expr}, ''), chr(304), 'i ')), '[a-z]+')"


def split_lines(text_expr: str) -> str:
    """Return SQL that splits text into a list of lines."""
    return rf"regexp_split_to_array({text_expr}, '\r\n|\r|\n')"


def explode_words(relation: str, text_col: str = "line") -> str:
    """Return a subquery with one row per word of `text_col`, as `term` at position `pos`."""
    return f"""(
        SELECT * EXCLUDE (w), unnest(w) AS term, generate_subscripts(w, 1)::INT AS pos
        FROM (SELECT * EXCLUDE ({text_col}), {tokenize(text_col)} AS w FROM {relation}))"""


def explode_bigrams(relation: str) -> str:
    """Return a subquery with one row per bigram (`w1`, `w2`) of the `line` column."""
    return f"""(
        SELECT * EXCLUDE (w), unnest(w[1:len(w) - 1]) AS w1, unnest(w[2:]) AS w2
        FROM (SELECT * EXCLUDE (line), {tokenize("line")} AS w FROM {relation}) WHERE len(w) > 1)"""


def explode_distinct_tokens(relation: str) -> str:
    """Return a subquery with one row per distinct space-delimited token (`piece`) of `text`."""
    return f"""(
        SELECT * EXCLUDE (text), unnest(list_distinct(string_split(text, ' '))) AS piece
        FROM {relation})"""


def utc_date(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


LINE_WORDS = explode_words("text_lines")
LINE_BIGRAMS = explode_bigrams("text_lines")
WORD_COUNTS = f"(SELECT term, count(*) AS n FROM {LINE_WORDS} GROUP BY ALL)"
BIGRAM_COUNTS = f"(SELECT w1, w2, count(*) AS n FROM {LINE_BIGRAMS} GROUP BY ALL)"

DISTINCT_LINES = "(SELECT DISTINCT file_id, byte_offset, line FROM text_lines)"
LINE_POSTINGS = f"""(
    SELECT term, file_id, byte_offset, tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT term, file_id, byte_offset, count(*) AS tf
          FROM {explode_words(DISTINCT_LINES)} GROUP BY ALL))"""
LINE_DICTIONARY = f"(SELECT DISTINCT term, df FROM {LINE_POSTINGS})"

FILE_LINES = r"""(
    WITH ended AS (
        SELECT file_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT file_id, regexp_extract_all(body, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS parts
              FROM text_files WHERE body <> chr(65279)))
    SELECT file_id,
           (sum(strlen(part)) OVER (PARTITION BY file_id ORDER BY line_no) - strlen(part))::BIGINT
               AS byte_offset,
           regexp_replace(if(line_no = 1 AND part[1] = chr(65279), part[2:], part), '[\r\n]+', '')
               AS line
    FROM ended)"""

NAMED_LINES = """(
    SELECT file_id, byte_offset, coalesce(name, 'default') AS doc_name, line
    FROM (SELECT *,
                 last_value(if(line LIKE '###%' AND length(line) >= 36, line[37:], NULL)
                            IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY byte_offset) AS name
          FROM section_lines)
    WHERE line IS NULL OR line NOT LIKE '###%')"""
NAMED_POSTINGS = f"""(
    SELECT term, doc_name, count(*) AS tf, count(DISTINCT (file_id, byte_offset)) AS n_lines
    FROM {explode_words(NAMED_LINES)} GROUP BY ALL)"""

PARSED_DUMPS = """(
    SELECT shard_id, line_no,
           CASE WHEN coalesce(cut, 0) = 0 THEN 'no_separator'
                WHEN cut <= 14 OR length(line) - cut - 13 < 16 THEN 'too_short'
                ELSE 'ok' END AS status,
           if(status = 'ok', line[15:cut - 1], NULL) AS title,
           if(status = 'ok', line[cut + 14:length(line) - 16], NULL) AS text
    FROM (SELECT *, strpos(line, '</title><text>') AS cut FROM dump_lines))"""

ARTICLE_LINES = f"(SELECT topic, unnest({split_lines('text')}) AS line FROM articles)"
ARTICLE_POSTINGS = f"""(
    SELECT term, article_id, count(*) AS tf FROM {explode_words("articles", "text")} GROUP BY ALL)"""
EDITED_ARTICLES = """(
    SELECT article_id, text FROM articles
    WHERE article_id NOT IN (SELECT article_id FROM article_edits)
    UNION ALL
    SELECT article_id, text FROM article_edits
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY edited_at DESC, edit_id DESC) = 1
        AND NOT is_removal)"""

KEYWORDS = """(
    SELECT list_name, keyword, min(pos) AS pos
    FROM keyword_lists WHERE keyword <> '' GROUP BY ALL)"""
MENTIONS = f"""(
    SELECT list_name, keyword, article_id
    FROM {KEYWORDS} JOIN {explode_distinct_tokens("articles")} ON piece = keyword)"""

SEARCHES = f"""(
    SELECT * FROM (
        SELECT search_id,
               list_distinct({tokenize("wanted")}) AS wanted,
               {tokenize("unwanted")} AS unwanted
        FROM saved_searches)
    WHERE len(wanted) > 0)"""
