"""Expected results of the search queries, written independently in DuckDB SQL over the raw tables. URLs are omitted."""

RAW_TEXT = r"""
SELECT relative_path, last_modified, octet_length(file_bytes) AS size_bytes,
    CASE WHEN try(decode(file_bytes)) IS NULL THEN 'undecodable' ELSE 'ok' END AS status,
    replace(regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)) AS extracted_layout,
    length(extracted_layout) AS n_chars
FROM (SELECT * FROM document_files
      QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC) = 1)
WHERE file_bytes IS NOT NULL AND (relative_path LIKE '%.md' OR relative_path LIKE '%.txt')
"""

_FILE_LINES = f"(SELECT relative_path, string_split(extracted_layout, chr(10)) AS lines FROM ({RAW_TEXT}))"

TITLES_AND_AUTHORS = f"""
SELECT relative_path, nullif(trim([line[3:] FOR line IN lines IF line LIKE '# %'][1], ' '), '') AS title,
    nullif(trim([line[8:] FOR line IN lines IF line ILIKE 'author:%'][1], ' '), '') AS author
FROM {_FILE_LINES}
"""

MARKDOWN_PIECES = f"""
WITH lines AS (
    SELECT *, length(regexp_extract(line, '^(#{{1,3}}) ', 1)) AS level
    FROM (SELECT relative_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM {_FILE_LINES})),
placed AS (
    SELECT *, count(*) FILTER (level > 0) OVER file AS section_no,
        arg_max(line, line_no) FILTER (level = 1) OVER file AS line_1,
        arg_max(line, line_no) FILTER (level IN (1, 2)) OVER file AS line_2,
        arg_max(line, line_no) FILTER (level > 0) OVER file AS line_3
    FROM lines WINDOW file AS (PARTITION BY relative_path ORDER BY line_no)),
sections AS (
    SELECT relative_path, section_no, trim(line_1[3:], ' ') AS header_1,
        CASE WHEN line_2 LIKE '## %' THEN trim(line_2[4:], ' ') END AS header_2,
        CASE WHEN line_3 LIKE '### %' THEN trim(line_3[5:], ' ') END AS header_3,
        trim(string_agg(line, chr(10) ORDER BY line_no), ' ' || chr(9) || chr(10)) AS text
    FROM placed WHERE level = 0 GROUP BY ALL)
SELECT relative_path, (row_number() OVER (PARTITION BY relative_path ORDER BY section_no, start) - 1)::INT AS chunk_no,
    header_1, header_2, header_3, substr(text, start + 1, 2000) AS body
FROM (SELECT *, unnest(range(0, greatest(length(text) - 300, 1), 1700)) AS start FROM sections WHERE text <> '')
"""

CHUNKS = f"""
SELECT relative_path, chunk_no,
    concat(relative_path, ':', chr(10), header_1, ' -> ' || header_2, ' -> ' || header_3, body) AS chunk,
    'English' AS language
FROM ({MARKDOWN_PIECES})
"""

POSTINGS = rf"""
SELECT term, relative_path, chunk_no, count(*) AS term_count,
    sum(count(*)) OVER (PARTITION BY relative_path, chunk_no)::BIGINT AS chunk_length,
    count(*) OVER (PARTITION BY term) AS chunk_frequency, language
FROM (SELECT * EXCLUDE (chunk), lower(unnest(regexp_extract_all(chunk, '[\pL\pN]+'))) AS term FROM ({CHUNKS}))
GROUP BY term, relative_path, chunk_no, language
"""

TERM_STATISTICS = f"""
SELECT term, count(*) AS chunks, count(DISTINCT relative_path) AS files, sum(term_count)::BIGINT AS occurrences
FROM ({POSTINGS}) GROUP BY term
"""

KEYWORD_HITS = rf"""
WITH postings AS MATERIALIZED ({POSTINGS}),
lengths AS (SELECT DISTINCT relative_path, chunk_no, chunk_length FROM postings),
scores AS (
    SELECT query_id, relative_path, chunk_no,
        sum(ln(1 + ((SELECT count(*) FROM lengths) - chunk_frequency + 0.5) / (chunk_frequency + 0.5))
            * 2.2 * term_count
            / (term_count + 1.2 * (0.25 + 0.75 * chunk_length / (SELECT avg(chunk_length) FROM lengths)))) AS score
    FROM (SELECT DISTINCT query_id, language_filter, lower(unnest(regexp_extract_all(query_text, '[\pL\pN]+'))) AS term
          FROM search_queries)
    JOIN postings USING (term) WHERE language = coalesce(language_filter, language)
    GROUP BY query_id, relative_path, chunk_no)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, relative_path, chunk_no)::INT AS hit_rank,
    relative_path, chunk_no, score
FROM scores QUALIFY hit_rank <= 10
"""
