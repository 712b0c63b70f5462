"""DuckDB reference implementations of the corpus queries expressible in SQL, used for expected results in tests."""

EXACT_COPY_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (SELECT *, sha256(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
      FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
WINDOW copies AS (PARTITION BY text_sha256)"""

BEST_MATCHING_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (SELECT asking.vec_id AS query_id, offered.vec_id, list_dot_product(asking.vector, offered.vector)::BIGINT AS score
      FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id % 20 = 0 AND asking.vec_id <> offered.vec_id)
QUALIFY rank <= 20"""

FORMATTED_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL),
rendered AS (
    SELECT conv_id, role, text, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS written,
           sum(length(written)) OVER (PARTITION BY conv_id
               ORDER BY turn NULLS LAST, sha256(length(role) || ':' || role || ':' || text)) AS stop
    FROM turns),
chats AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(written, '' ORDER BY stop) AS chat,
           string_agg((stop - length(text) - 11) || ':' || stop, ',' ORDER BY stop) FILTER (role = 'assistant') AS spans
    FROM rendered GROUP BY conv_id)
SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, n_turns, count(*) AS copies, chat AS text,
       coalesce(spans, '') AS trained_spans
FROM chats
WHERE NOT EXISTS (FROM chats AS longer WHERE longer.n_turns > chats.n_turns AND starts_with(longer.chat, chats.chat))
GROUP BY n_turns, chat, spans"""
