"""Brute-force DuckDB reference implementations of the queries that have exact results."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS answers
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(answers) AS loss_chars,
    sha256(answers) AS loss_sha256
FROM joined
"""

REPEATED_PASSAGES = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), runs AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM runs
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM lowered
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n_words, 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def _build_kmeans_ctes(
    scale: int, parts: int, entries: int, start_order: str, rounds: int
) -> str:
    """Build k-means CTEs for 64-dimensional vectors, ending in ``centres`` and ``nearest``.

    Each subvector is compared with every centroid of its subspace.
    """
    subvector_dim = 64 // parts
    ctes = [f"""points AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor({scale} * x::DOUBLE)::BIGINT) AS point
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), parts AS MATERIALIZED (
    SELECT vec_id, label, part, point[part * {subvector_dim} + 1 : (part + 1) * {subvector_dim}] AS piece
    FROM points, range({parts}) r(part)
), centres_0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY {start_order}) - 1 AS entry, piece AS centre FROM parts
    QUALIFY entry < {entries})"""]
    for iteration in range(rounds + 1):
        ctes.append(f"""nearest_{iteration} AS MATERIALIZED (
    SELECT *, list_sum(list_transform(piece, lambda x, i: (x - centre[i]) * (x - centre[i])))::BIGINT AS distance
    FROM parts JOIN centres_{iteration} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), means_{iteration} AS (
    SELECT part, entry, axis, floor(sum(piece[axis + 1]) / count(*))::BIGINT AS mean
    FROM nearest_{iteration}, range({subvector_dim}) r(axis) GROUP BY ALL
), centres_{iteration + 1} AS MATERIALIZED (
    SELECT part, entry, coalesce(moved, centre) AS centre FROM centres_{iteration}
    LEFT JOIN (SELECT part, entry, list(mean ORDER BY axis) AS moved FROM means_{iteration} GROUP BY ALL)
        USING (part, entry))""")
    return ", ".join(
        [
            *ctes,
            f"centres AS (FROM centres_{rounds}), nearest AS (FROM nearest_{rounds})",
        ]
    )


EMBEDDING_CLUSTERS = f"""
WITH {_build_kmeans_ctes(scale=256, parts=1, entries=40, start_order="sha256('2:' || vec_id)", rounds=5)}
SELECT vec_id, entry::INT AS cluster, distance, (sum(distance) OVER (PARTITION BY entry))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM nearest
"""

EMBEDDING_CODES = f"""
WITH {_build_kmeans_ctes(scale=4096, parts=8, entries=16, start_order="vec_id", rounds=6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM centres) AS codebooks_sha256
FROM nearest GROUP BY vec_id, label
"""
