"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

DEDUPLICATED_LINES = """
    WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
    numbered AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
    windows AS (
        SELECT *, lead(line) OVER in_text AS second, lead(line, 2) OVER in_text AS third
        FROM numbered WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT *, third IS NOT NULL
            AND row_number() OVER (PARTITION BY line, second, third ORDER BY doc_id, place) > 1 AS is_repeat
        FROM windows),
    covered AS (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS gone
        FROM repeats),
    runs AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM covered WHERE gone),
    spans AS (SELECT doc_id, {'start': min(place)::int, 'end': max(place)::int + 1} AS span FROM runs
        GROUP BY doc_id, run),
    removed AS (SELECT doc_id, list(span ORDER BY span) AS removed FROM spans GROUP BY doc_id),
    kept AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '') AS text,
            count(*) AS n_lines, count(*) FILTER (gone) AS n_removed
        FROM covered GROUP BY doc_id)
    SELECT doc_id, kept.text, coalesce(n_lines, 0)::int AS n_lines, coalesce(n_removed, 0)::int AS n_removed,
        coalesce(removed, []) AS removed
    FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN removed USING (doc_id)"""
