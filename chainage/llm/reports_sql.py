"""The reports that plain DuckDB SQL can state, with no regard for speed; the tests hold the two together."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_positions_sql(text: str) -> str:
    return f"""
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS.format(text)} AS words FROM documents)
    """


def _ngram_sql(length: int) -> str:
    frame = f"ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place {frame})"


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, {_ngram_sql(5)} AS shingle FROM ({_word_positions_sql(_LOWER_CASE)})
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) = x.n AND x.n = y.n AS equal
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY one, other, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, (SELECT min(target) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND equal), doc_id) AS representative_id
FROM sizes s
"""

REPEATED_PASSAGES_SQL = f"""
WITH windows AS (SELECT *, {_ngram_sql(20)} AS passage FROM ({_word_positions_sql("text")})),
judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
    FROM windows
),
covered AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

_USABLE_VECTORS = """
SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
"""

EMBEDDING_NEIGHBOURS_SQL = f"""
WITH usable AS ({_USABLE_VECTORS})
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector) WHERE q.vec_id % 20 = 0
)
QUALIFY rank <= 20
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED ({_USABLE_VECTORS}),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),
reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links ON one = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(target) AS component_id,
       vec_id = min(target) AS kept
FROM reached GROUP BY vec_id
"""


def _word_buckets_sql(table: str, key: str) -> str:
    words = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
    return f"""
    WITH words AS MATERIALIZED (SELECT {key}, unnest({words}) AS word FROM {table})
    FROM words JOIN (SELECT word, {_crc32_sql("word")} % 10000 AS bucket FROM words GROUP BY word) USING (word)
    """


def _crc32_sql(text: str) -> str:
    """The unsigned CRC-32 of a text that is not empty, bit by bit; DuckDB has no function for it."""
    bits = f"[get_bit(encode({text})::BIT, xor(n, 7)::INT)::BIGINT FOR n IN range(8 * strlen({text}))]"
    step = f"xor(crc >> 1, (xor(crc, b) & 1) * {0xEDB88320})"
    return (
        f"xor(list_reduce({bits}, lambda crc, b: {step}, {0xFFFFFFFF}), {0xFFFFFFFF})"
    )


IMPORTANCE_DRAW_SQL = f"""
WITH corpus AS MATERIALIZED ({_word_buckets_sql("documents", "doc_id")}),
target AS MATERIALIZED ({_word_buckets_sql("benchmark", "item_id")}),
gains AS (
    SELECT bucket, floor(1000 * ln((coalesce(t, 0) + 1) * (SELECT count(*) + 10000 FROM corpus)::DOUBLE
                                   / ((s + 1) * (SELECT count(*) + 10000 FROM target)::DOUBLE))) AS gain
    FROM (SELECT bucket, count(*) AS s FROM corpus GROUP BY bucket)
    LEFT JOIN (SELECT bucket, count(*) AS t FROM target GROUP BY bucket) USING (bucket)
),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS h,
           weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN (corpus JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_features, weight, score,
       CASE WHEN n_features >= 20 AND row_number() OVER ranking <= count(*) OVER (PARTITION BY n_features >= 20) // 10
            THEN row_number() OVER ranking END AS rank
FROM scored WINDOW ranking AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id)
"""
