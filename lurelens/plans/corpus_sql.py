"""Expected-result SQL (DuckDB dialect) for the corpus jobs.

Each constant states, over a view named ``labeled_texts``, what the job of
the same name returns; tests compare the two.  The keyword expressions are
generated from the same lexicons the jobs use.
"""

from __future__ import annotations

from lurelens.functions.lexicons import SCARCITY, SOCIAL_PROOF, SOCIAL_PROOF_EXTENDED, URGENCY
from lurelens.plans.corpus import EXAMPLE_TERMS

# White space as Python's str.split() sees it, in RE2 syntax.
WS = r"\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# The Unicode Uppercase property: Lu plus Other_Uppercase.
UPPER = r"[\p{Lu}\x{2160}-\x{216f}\x{24b6}-\x{24cf}\x{1f130}-\x{1f149}\x{1f150}-\x{1f169}\x{1f170}-\x{1f189}]"


def quote(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def keyword_score_sql(text: str, terms) -> str:
    """SQL counting the entries of ``terms`` found in ``text``."""
    hits = [f"(CASE WHEN contains(lower(coalesce({text}, '')), {quote(t.lower())}) THEN 1 ELSE 0 END)"
            for t in terms]
    return "CAST(" + " + ".join(hits) + " AS INTEGER)" if hits else "0"


def clean_text_sql(text: str) -> str:
    """SQL for the cleaned text."""
    return rf"regexp_replace(lower({text}), '[^a-z0-9 \t\n\x0b\f\r]', ' ', 'g')"


def word_count_sql(text: str) -> str:
    """SQL for the number of white-space separated pieces."""
    return f"CAST(len(regexp_extract_all(coalesce({text}, ''), '[^{WS}]+')) AS INTEGER)"


def caps_ratio_sql(text: str) -> str:
    """SQL for the share of upper-case characters (as FLOAT)."""
    t = f"coalesce({text}, '')"
    return f"CAST(len(regexp_extract_all({t}, '{UPPER}')) / greatest(length({t}), 1) AS FLOAT)"


def tokenize_sql(text: str) -> str:
    """SQL for the ordered word tokens."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[a-z0-9]+')"


def cast_label_sql(label: str) -> str:
    """SQL for the integer class of a raw label."""
    trimmed = f"regexp_replace({label}, '^[{WS}]+|[{WS}]+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({trimmed}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST(regexp_extract({trimmed}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


REJECT_REASON_SQL = (f"CASE WHEN {_missing('text')} THEN 'missing_text' "
                     f"WHEN {_missing('label')} THEN 'missing_label' "
                     f"WHEN {cast_label_sql('label')} IS NULL THEN 'bad_label' "
                     f"WHEN {cast_label_sql('label')} NOT IN (0, 1) THEN 'label_not_binary' END")

TRAINING_ROWS_SQL = (f"SELECT page_id, text, {cast_label_sql('label')} AS label_index FROM labeled_texts "
                     f"WHERE ({REJECT_REASON_SQL}) IS NULL")

HASH_BUCKET_SQL = "CAST(CAST('0x' || substr(md5('42:' || text), 1, 8) AS UBIGINT) % 100 AS INTEGER)"

DROP_ID_SQL = "SELECT text, label FROM labeled_texts"

DROP_INCOMPLETE_SQL = (f"SELECT page_id, text, label FROM labeled_texts "
                       f"WHERE NOT {_missing('text')} AND NOT {_missing('label')}")

RENAME_LABEL_SQL = "SELECT page_id, text, label AS label_index FROM labeled_texts"

CAST_LABEL_SQL = f"SELECT page_id, label, {cast_label_sql('label')} AS label_index FROM labeled_texts"

DROP_BAD_LABELS_SQL = (f"SELECT page_id, text, {cast_label_sql('label')} AS label_index FROM labeled_texts "
                       f"WHERE NOT {_missing('text')} AND NOT {_missing('label')} "
                       f"AND {cast_label_sql('label')} IS NOT NULL")

QUARANTINE_BAD_LABELS_SQL = (f"SELECT page_id, text, label, reason FROM "
                             f"(SELECT *, {REJECT_REASON_SQL} AS reason FROM labeled_texts) "
                             f"WHERE reason IS NOT NULL")


def _scored_sql(name: str, expr: str) -> str:
    return f"SELECT page_id, text, {expr} AS {name} FROM labeled_texts"


CLEAN_TEXT_SQL = _scored_sql("text_cleaned", clean_text_sql("text"))
KEYWORD_SCORE_SQL = _scored_sql("score", keyword_score_sql("text", EXAMPLE_TERMS))
URGENCY_SCORE_SQL = _scored_sql("urgency_score", keyword_score_sql("text", URGENCY))
SCARCITY_SCORE_SQL = _scored_sql("scarcity_score", keyword_score_sql("text", SCARCITY))
SOCIAL_PROOF_SCORE_SQL = _scored_sql("social_proof_score", keyword_score_sql("text", SOCIAL_PROOF))
SOCIAL_PROOF_SCORE_VARIANT_SQL = _scored_sql("social_proof_score",
                                             keyword_score_sql("text", SOCIAL_PROOF_EXTENDED))
WORD_COUNT_SQL = _scored_sql("text_length", word_count_sql("text"))
CAPS_RATIO_SQL = _scored_sql("caps_ratio", caps_ratio_sql("text"))
TOKENIZE_SQL = _scored_sql("words_array", tokenize_sql("text"))


def _features_sql(social_terms) -> str:
    return (f"{clean_text_sql('text')} AS text_cleaned, "
            f"{keyword_score_sql('text', URGENCY)} AS urgency_score, "
            f"{keyword_score_sql('text', SCARCITY)} AS scarcity_score, "
            f"{keyword_score_sql('text', social_terms)} AS social_proof_score, "
            f"{word_count_sql('text')} AS text_length, {caps_ratio_sql('text')} AS caps_ratio, "
            f"{tokenize_sql('text')} AS words_array")


TEXT_FEATURES_SQL = f"SELECT page_id, text, label, {_features_sql(SOCIAL_PROOF)} FROM labeled_texts"

PREPARE_TRAINING_FEATURES_SQL = (f"SELECT page_id, text, label_index, {_features_sql(SOCIAL_PROOF_EXTENDED)} "
                                 f"FROM ({DROP_BAD_LABELS_SQL})")

MATERIALIZE_SQL = PREPARE_TRAINING_FEATURES_SQL

TRAIN_TEST_SPLIT_SQL = (f"SELECT page_id, text, label_index, "
                        f"CASE WHEN {HASH_BUCKET_SQL} >= 80 THEN 'test' ELSE 'train' END AS split "
                        f"FROM ({TRAINING_ROWS_SQL})")

LABEL_BALANCE_BY_SPLIT_SQL = (f"SELECT split, label_index, count(*) AS rows, "
                              f"count(*) / sum(count(*)) OVER (PARTITION BY split) AS share "
                              f"FROM ({TRAIN_TEST_SPLIT_SQL}) GROUP BY split, label_index")

_DOCS = f"SELECT row_number() OVER () AS doc, page_id, {tokenize_sql('text')} AS tokens FROM ({TRAINING_ROWS_SQL})"

FIT_VOCABULARY_SQL = f"""
WITH docs AS ({_DOCS}),
occ AS (SELECT unnest(tokens) AS term FROM docs),
pres AS (SELECT unnest(list_distinct(tokens)) AS term FROM docs),
totals AS (SELECT term, count(*) AS total FROM occ GROUP BY term),
dfs AS (SELECT term, count(*) AS doc_freq FROM pres GROUP BY term),
ranked AS (SELECT t.term, t.total, d.doc_freq FROM totals t JOIN dfs d USING (term)
           WHERE d.doc_freq >= 2 ORDER BY t.total DESC, t.term LIMIT 1000)
SELECT CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS term_index,
       term, total, doc_freq FROM ranked
"""

FIT_IDF_SQL = f"""
WITH docs AS ({_DOCS}), vocab AS ({FIT_VOCABULARY_SQL}),
n AS (SELECT count(*) AS n FROM docs)
SELECT term_index, term, doc_freq, ln((n.n + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab, n
"""

_WEIGHTS = f"""
WITH docs AS ({_DOCS}), vocab AS ({FIT_VOCABULARY_SQL}),
n AS (SELECT count(*) AS n FROM docs),
occ AS (SELECT doc, unnest(tokens) AS term FROM docs),
counts AS (SELECT o.doc, v.term_index, count(*)::DOUBLE AS cnt,
                  ln((n.n + 1.0) / (v.doc_freq + 1.0)) AS idf
           FROM occ o JOIN vocab v USING (term), n GROUP BY o.doc, v.term_index, v.doc_freq, n.n)
"""

TERM_COUNTS_SQL = _WEIGHTS + """
SELECT d.page_id,
       coalesce(list(c.term_index ORDER BY c.term_index) FILTER (WHERE c.term_index IS NOT NULL),
                []::INTEGER[]) AS indices,
       coalesce(list(c.cnt ORDER BY c.term_index) FILTER (WHERE c.term_index IS NOT NULL),
                []::DOUBLE[]) AS counts
FROM docs d LEFT JOIN counts c USING (doc) GROUP BY d.doc, d.page_id
"""

TFIDF_SQL = _WEIGHTS + """
SELECT d.page_id,
       coalesce(list(c.term_index ORDER BY c.term_index) FILTER (WHERE c.term_index IS NOT NULL),
                []::INTEGER[]) AS indices,
       coalesce(list(c.cnt * c.idf ORDER BY c.term_index) FILTER (WHERE c.term_index IS NOT NULL),
                []::DOUBLE[]) AS values
FROM docs d LEFT JOIN counts c USING (doc) GROUP BY d.doc, d.page_id
"""

_CAUGHT = " OR ".join(f"contains(term, {quote(t)})" for t in sorted({*URGENCY, *SCARCITY, *SOCIAL_PROOF}))

SUGGEST_LEXICON_TERMS_SQL = f"""
WITH docs AS (SELECT label_index, {tokenize_sql('text')} AS t FROM ({TRAINING_ROWS_SQL})),
n AS (SELECT count(*) FILTER (label_index = 1) AS p, count(*) FILTER (label_index = 0) AS n FROM docs),
terms AS (SELECT label_index, unnest(list_distinct(list_concat(
              t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])))) AS term FROM docs),
c AS (SELECT term, count(*) FILTER (label_index = 1) AS positive_docs, count(*) FILTER (label_index = 0) AS negative_docs
      FROM terms WHERE NOT ({_CAUGHT}) GROUP BY term HAVING count(*) >= 2)
SELECT term, positive_docs, negative_docs,
       ((positive_docs + 1) / (n.p + 2)) / ((negative_docs + 1) / (n.n + 2)) AS lift
FROM c, n WHERE positive_docs * n.n > negative_docs * n.p
"""
